"""Feature expressions over six months of bills and payments, as ``{column: SQL}`` per feature group.

Missing amounts must be null, not NaN. Adding ``0D`` to a quotient normalises -0.0 to 0.0.
"""

from itertools import pairwise

from riskframe.functions.columns import INFINITY
from riskframe.schema import BILLS, MONTHS, PAYMENTS


def _change_rate_exprs(prefix: str, amount_cols: tuple[str, ...]) -> dict[str, str]:
    """Return SQL for the relative change from each month to the previous calendar month, or 0 if the base is 0."""
    return {
        f"{prefix}_change_rate_amt{month}_amt{month + 1}": f"if({base} = 0, 0D, ({previous} - {base}) / {base} + 0D)"
        for month, (base, previous) in enumerate(pairwise(amount_cols), start=1)
    }


FEATURE_GROUPS: dict[str, dict[str, str]] = {
    # Credit utilisation. With a zero limit, the ratio is infinite for a non-zero bill and null for a zero bill.
    "bill_to_limit_ratio": {
        f"{bill}_limit_bal_ratio": f"if(limit_bal = 0, nullif({bill}, 0D) * {INFINITY}, {bill} / limit_bal + 0D)"
        for bill in BILLS
    },
    # Fraction of the bill that was paid. A payment against a zero bill is an overpayment and is encoded as negative.
    "pay_to_bill_ratio": {
        f"{payment}_{bill}_ratio": f"CASE WHEN {bill} = 0 THEN -{payment} WHEN {payment} = 0 THEN 0 "
        f"ELSE {payment} / {bill} END + 0D"
        for bill, payment in zip(BILLS, PAYMENTS)
    },
    # Number of months that ended with a credit balance (a negative bill).
    "num_overpays": {
        "num_overpays": " + ".join(f"if({bill} < 0, 1, 0)" for bill in BILLS)
    },
    # Unpaid amount of each bill.
    "payment_delay": {
        f"payment_delay_amt{month}": f"if({bill} > {payment}, {bill} - {payment}, 0D)"
        for month, bill, payment in zip(MONTHS, BILLS, PAYMENTS)
    },
    "payment_change_rate": _change_rate_exprs("payment", PAYMENTS),
    "bill_change_rate": _change_rate_exprs("bill", BILLS),
    "total_payment": {
        "total_payment": " + ".join(f"coalesce({payment}, 0D)" for payment in PAYMENTS)
        + " + 0D"
    },
}
