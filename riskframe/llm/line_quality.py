"""Quality filtering with a conditional random field (CRF) that labels each line as content or boilerplate.

A document is kept if it passes two heuristic rules and enough of its words are on content lines. The CRF is trained on
examples with the columns ``text`` and ``is_content`` (one flag per line). No manual annotation is needed:
:func:`page_examples` derives the labels from HTML markup and :func:`document_examples` from document ratings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import splitmix64
from riskframe.llm.crf import LinearChainCrf
from riskframe.llm.line_features import Lines
from riskframe.llm.text import positions_in_runs, struct_of, make_text_udf, with_fields
from riskframe.llm.training import bounded_sample, labelled_documents
from riskframe.tasks import to_lists

CONTENT, BOILERPLATE = 0, 1
MAX_EXAMPLES = 2_000
MAX_EXAMPLE_BYTES = 8 << 20

# Longer examples are split into sequences of this many lines to bound the number of steps per training pass.
_TRAINING_LINES = 64
_SPLICED_LINES = 3

_HIDDEN_MARKUP = r"(?is)<(script|style|head)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_MAIN_ELEMENT = r"(?is)\A(.*?)<(article|main)\b[^<>]*>(.*?)(?:</\2\s*>|\z)(.*)"
_BLOCK_TAG = r"(?i)</?(?:p|br|div|li|tr|h[1-6]|nav|header|footer|aside|section|pre|blockquote)\b[^<>]*>"

_ASSESSMENT_SCHEMA = (
    "struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>>"
)


def _label_lines(text: Column, is_content: Column) -> Column:
    return F.array_repeat(is_content, F.regexp_count(text, F.lit("\n")) + 1)


def document_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 17,
) -> DataFrame:
    """Sample rated documents, up to ``max_rows`` and ``max_bytes`` of text. All lines are content if ``quality`` is 1."""
    rated_df = labelled_documents(
        docs, labels.select("doc_id", "quality"), max_rows, seed
    ).drop("doc_id")
    line_labels = _label_lines(F.col("text"), F.col("quality") == 1)
    return bounded_sample(rated_df, max_rows, max_bytes, seed).select(
        "text", line_labels.alias("is_content")
    )


def page_examples(
    pages: DataFrame,
    max_rows: int = MAX_EXAMPLES // 4,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 17,
) -> DataFrame:
    """Sample pages, up to ``max_rows`` and ``max_bytes`` of ``html``, and label their visible lines.

    Lines inside the first ``article`` or ``main`` element are content. Pages with neither element are dropped.
    """
    sample_df = bounded_sample(
        pages.select(F.col("html").alias("text")), max_rows, max_bytes, seed
    )
    html_df = sample_df.select(
        F.regexp_replace("text", _HIDDEN_MARKUP, "").alias("html")
    )

    def extract_visible_text(group: int) -> Column:
        with_newlines = F.regexp_replace(
            F.regexp_extract("html", _MAIN_ELEMENT, group), _BLOCK_TAG, "\n"
        )
        return F.regexp_replace(with_newlines, r"<[^<>]*>|&#?\w+;", "")

    before = extract_visible_text(1)
    main = extract_visible_text(3)
    after = extract_visible_text(4)
    line_labels = [
        _label_lines(section, F.lit(section is main))
        for section in (before, main, after)
    ]
    return html_df.where(F.col("html").rlike(_MAIN_ELEMENT)).select(
        F.concat_ws("\n", before, main, after).alias("text"),
        F.concat(*line_labels).alias("is_content"),
    )


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = Lines(texts)
    features = lines.features()
    return struct_of(
        numbers=to_lists(lines.numbers, lines.counts),
        features=to_lists(features.ravel(), lines.counts * features.shape[1]),
    )


def _collect_training_lines(
    examples_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect line features, labels and sequence lengths to the driver. ``examples_df`` must be bounded in size."""
    schema = "struct<numbers array<int>, features array<double>>"
    features_df = examples_df.withColumn(
        "lines",
        make_text_udf(examples_df.sparkSession, _extract_line_features, schema)("text"),
    )
    line_labels = F.transform(
        "lines.numbers", lambda line_number: F.get("is_content", line_number)
    )
    train_data = features_df.select(
        F.xxhash64("text", "is_content").alias("order"),
        "lines.features",
        line_labels.alias("flags"),
    )
    train_data = train_data.toArrow().sort_by("order")
    features = (
        pc.list_flatten(train_data["features"])
        .to_numpy()
        .reshape(-1, Lines(pa.array([""])).features().shape[1])
    )
    labels = np.where(
        pc.list_flatten(train_data["flags"]).fill_null(True).to_numpy(),
        CONTENT,
        BOILERPLATE,
    )
    starts = np.flatnonzero(
        positions_in_runs(pc.list_value_length(train_data["flags"]).to_numpy())
        % _TRAINING_LINES
        == 0
    )
    return features, labels, np.diff(starts, append=len(labels))


def _splice_sequences(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Shuffle short chunks of lines from different texts into new training sequences.

    Document-level ratings contain no label transitions, so the CRF would otherwise learn that adjacent lines always
    share a label.
    """
    chunk_ids = np.cumsum(positions_in_runs(lengths) % _SPLICED_LINES == 0)
    order = splitmix64(chunk_ids, 0).argsort(kind="stable")
    return (
        features[order],
        labels[order],
        np.diff(np.arange(0, len(labels), _TRAINING_LINES), append=len(labels)),
    )


def strip_boilerplate(
    text: Column | str = "text", boilerplate_lines: Column | str = "boilerplate_lines"
) -> Column:
    """Remove the lines listed in ``boilerplate_lines`` from an assessed text."""

    def join_content_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), boilerplate_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_content_lines)[0]


@dataclass(frozen=True)
class LineQualityFilter:
    """Document filter that combines a trained line labeller with heuristic thresholds."""

    labeller: LinearChainCrf
    min_content_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    @classmethod
    def fit(
        cls,
        rated: DataFrame,
        layouts: DataFrame | None = None,
        l2: float = 0.1,
        **thresholds: float,
    ) -> "LineQualityFilter":
        """Train on size-bounded example sets. With no examples, every line is content and only the heuristics apply.

        ``rated`` provides examples of low-quality text, and ``layouts`` of boilerplate around a page's main text. As
        the main text may itself be low quality, its lines count as content only if a labeller trained on ``rated``
        alone agrees.
        """
        rated_data = _splice_sequences(*_collect_training_lines(rated))
        labeller = LinearChainCrf.fit(*rated_data, n_labels=2, l2=l2)
        if layouts is not None:
            features, labels, lengths = _collect_training_lines(layouts)
            layout_data = (
                features,
                np.where(labels == CONTENT, labeller.decode(features, lengths), labels),
                lengths,
            )
            labeller = LinearChainCrf.fit(
                *map(np.concatenate, zip(rated_data, layout_data)), n_labels=2, l2=l2
            )
        return cls(labeller, **thresholds)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add text statistics, line labels and the filter decision. Rows are evaluated independently, with no shuffle.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: words in trigrams that occur more than once in the text.
        - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
        - ``boilerplate_lines`` (zero-based) and ``content_share``, the fraction of words on the remaining lines.
        - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

        Null or blank texts get 0 for all counts and ``content_share``. Duplicate rows get the same decision, other
        columns pass through unchanged, and empty input gives an empty result.
        """
        return with_fields(docs, self._assessment(docs))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`assess` marks as ``kept``, unchanged."""
        return docs.where(self._assessment(docs)["kept"])

    def _assessment(self, docs: DataFrame) -> Column:
        return make_text_udf(docs.sparkSession, self._assess_texts, _ASSESSMENT_SCHEMA)(
            "text"
        )

    def _assess_texts(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        is_content = self.labeller.decode(lines.features(), lines.counts) == CONTENT
        n_words = lines.per_text(lines.n_words)
        n_repeat_words = lines.per_text(lines.n_repeat_words)
        content_share = lines.per_text(lines.n_words * is_content) / np.maximum(
            n_words, 1
        )
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        return struct_of(
            n_words=n_words,
            word_chars=lines.per_text(lines.word_chars),
            n_symbols=lines.per_text(lines.n_symbols),
            n_dup_lines=lines.per_text(lines.is_duplicate),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= self.min_content_share),
            content_share=content_share,
            boilerplate_lines=to_lists(
                lines.numbers[~is_content], lines.per_text(~is_content)
            ),
        )
