"""DataFrame-to-DataFrame operators for imbalanced binary classification."""

from fraudlens.operators.classes import (
    binary_counts,
    class_distribution,
    class_rates,
    class_totals,
    class_weights,
    feature_shift,
    utc_day,
    with_class_weights,
)
from fraudlens.operators.correlation import (
    correlation_from_stats,
    correlation_matrix,
    heatmap_cells,
    pearson,
    pearson_stats,
    target_correlations,
    target_slice,
    to_wide,
)
from fraudlens.operators.cumulative import running_totals
from fraudlens.operators.metrics import (
    binned_roc_auc,
    calibration_table,
    class_report,
    confusion,
    evaluate,
    pr_curve,
    roc_auc,
    roc_curve,
    threshold_report,
    weighted_metrics,
)
from fraudlens.operators.model import (
    fit,
    load_models,
    load_terms,
    margin_expr,
    model_terms,
    score,
    score_models,
)
from fraudlens.operators.projection import (
    assemble,
    name_classes,
    of_class,
    project,
    usable_rows,
    with_direction,
)
from fraudlens.operators.quality import (
    bad_rows,
    exact_duplicates,
    late_arrivals,
    latest_versions,
    validate_rows,
    version_conflicts,
)
from fraudlens.operators.ranking import rank_features, top_features
from fraudlens.operators.sampling import downsample, sample, split, split_parts, union_all

__all__ = [name for name in dir() if not name.startswith("_")]
