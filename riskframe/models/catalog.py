"""Registry of the classifiers in the default study and the hyperparameters used to compare them."""

from riskframe.models.adaboost import AdaBoost
from riskframe.models.base import Learner
from riskframe.models.boosting import GradientBoosting
from riskframe.models.ensembles import TreeEnsemble
from riskframe.models.spark_ml import DepthwiseBoosting, NeuralNetwork, RandomForest
from riskframe.models.svm import KernelSvm

# Trees of depth 5 have at most 32 leaves.
_BALANCED_BOOSTING = DepthwiseBoosting(
    max_depth=5, max_bins=255, min_leaf=20, balanced=True
)

CLASSIFIERS: dict[str, Learner] = {
    "decision_tree": TreeEnsemble(seed=17),
    "bagging": TreeEnsemble(n_trees=10, sample_share=1.0),
    "random_forest": RandomForest(balanced=True),
    "extra_trees": TreeEnsemble(
        n_trees=100, all_features=False, random_cuts=True, seed=17
    ),
    "adaboost": AdaBoost(),
    "gradient_boosting": DepthwiseBoosting(seed=17),
    "hist_gradient_boosting": _BALANCED_BOOSTING.with_settings(holdback=0.1),
    "leafwise_gradient_boosting": _BALANCED_BOOSTING,
    "mlp": NeuralNetwork(),
    "svm_kernel": KernelSvm(balanced=True),
}

# These learners support options that Spark ML lacks: unlimited depth, minimum node size, pruning and L2 regularization.
TUNABLE_FOREST = TreeEnsemble(
    n_trees=100, max_depth=8, sample_share=1.0, all_features=False, balanced=True
)
TUNABLE_BOOSTING = GradientBoosting(max_depth=10, balanced=True, holdback=0.2)

# Hyperparameters of the final models.
TUNED_FOREST = TUNABLE_FOREST.with_settings(
    n_trees=50, criterion="entropy", min_split=20
)
TUNED_BOOSTING = TUNABLE_BOOSTING.with_settings(
    max_rounds=200, max_depth=12, learning_rate=0.001, l2=0.001
)
