"""Infer candidate validation rules from the export's values.

A candidate is a constraint that nearly all rows already satisfy; the remaining rows are the violations
it would catch. Candidates have the columns of the ``quality_rules`` table, so required, minimum,
maximum and max_length rules can be copied into it unchanged.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from tillhouse.functions import text
from tillhouse.functions.columns import only_if
from tillhouse.functions.money import safe_divide
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.reshape import union_by_name
from tillhouse.quality.profiling import count_rows_where, value_counts
from tillhouse.schemas import EXPORT_FIELDS
from tillhouse.sources.scratch import materialize

MEASURES = ("quantity", "unit_price")

# Fraction of values in each tail that the suggested bounds exclude.
TAIL_FRACTION = Fraction(1, 1000)
# Minimum share of a column's values that an accepted format must match. This caps each column at 200 formats.
FORMAT_SHARE = 0.005
# Number of two-way hash splits per column used to prune dependency candidates. Affects performance only.
NUM_HASH_SPLITS = 3


def suggest_rules(export: DataFrame, min_confidence: float = 0.95) -> DataFrame:
    """Suggest rules satisfied by at least ``min_confidence`` of the applicable rows, with exact counts.

    ``check_kind`` is one of: required; minimum, maximum or max_length, with a ``threshold``;
    format, with the accepted character patterns in ``detail``; or depends_on, with the
    determinant column of the functional dependency in ``detail``.
    """
    counts = materialize(value_counts(export, EXPORT_FIELDS))
    non_null_counts = counts.filter(isnotnull("value"))
    normalized = export.select(*(text.code(name).alias(name) for name in EXPORT_FIELDS))
    column_pairs = _find_dependency_candidates(normalized, min_confidence)
    dependencies = (
        [_suggest_dependency_rules(normalized, column_pairs)] if column_pairs else []
    )
    candidates = union_by_name(
        [
            _suggest_required_rules(counts),
            _suggest_range_rules(non_null_counts),
            _suggest_format_rules(non_null_counts),
            *dependencies,
        ]
    )
    determinant = when(col("check_kind") == "depends_on", col("detail"))
    return candidates.select(
        concat_ws(":", "column_name", "check_kind", determinant).alias("rule_id"),
        "column_name",
        "check_kind",
        col("threshold").cast("decimal(12,2)"),
        lit("flag").alias("rule_action"),
        "detail",
        "rows_checked",
        "violations",
        (1 - safe_divide("violations", "rows_checked")).alias("confidence"),
    ).filter(col("confidence") >= min_confidence)


def _violation_aggregates(violation_condition: Column) -> list[Column]:
    return [
        F.sum("rows").alias("rows_checked"),
        count_rows_where(violation_condition).alias("violations"),
    ]


def _suggest_required_rules(counts: DataFrame) -> DataFrame:
    is_missing = isnull("value") | text.is_blank("value")
    return counts.groupBy("column_name").agg(
        lit("required").alias("check_kind"), *_violation_aggregates(is_missing)
    )


def _suggest_range_rules(non_null_counts: DataFrame) -> DataFrame:
    numeric_value = when(col("column_name").isin(*MEASURES), text.read_number("value"))
    histogram = (
        non_null_counts.withColumns(
            {
                "minimum": numeric_value,
                "maximum": numeric_value,
                "max_length": length("value"),
            }
        )
        .unpivot(
            ["column_name", "rows"],
            ["minimum", "maximum", "max_length"],
            "check_kind",
            "size",
        )
        .filter(isnotnull("size"))
        .groupBy("column_name", "check_kind", "size")
        .agg(F.sum("rows").alias("rows"))
    )
    rule_key = ["column_name", "check_kind"]
    is_lower_bound = col("check_kind") == "minimum"
    tail_quantiles = exact_quantiles(
        histogram,
        rule_key,
        "size",
        {"low": TAIL_FRACTION, "high": 1 - TAIL_FRACTION},
        weight="rows",
    )
    rule_thresholds = tail_quantiles.withColumn(
        "threshold", when(is_lower_bound, floor("low", 2)).otherwise(ceil("high", 2))
    )
    size = col("size")
    threshold = col("threshold")
    is_out_of_range = when(is_lower_bound, size < threshold).otherwise(size > threshold)
    return (
        histogram.join(broadcast(rule_thresholds), rule_key)
        .groupBy(*rule_key, threshold)
        .agg(*_violation_aggregates(is_out_of_range))
    )


def _suggest_format_rules(non_null_counts: DataFrame) -> DataFrame:
    pattern = text.character_pattern(text.trimmed("value")).alias("pattern")
    patterns = non_null_counts.groupBy("column_name", pattern).agg(
        F.sum("rows").alias("rows")
    )
    column_totals = broadcast(
        non_null_counts.groupBy("column_name").agg(F.sum("rows").alias("filled"))
    )
    is_accepted = col("rows") >= col("filled") * FORMAT_SHARE
    accepted_patterns = to_json(
        sort_array(collect_list(when(is_accepted, col("pattern"))))
    )
    return (
        patterns.join(column_totals, "column_name")
        .groupBy("column_name")
        .agg(
            lit("format").alias("check_kind"),
            accepted_patterns.alias("detail"),
            *_violation_aggregates(~is_accepted),
        )
    )


def _find_dependency_candidates(
    normalized: DataFrame, min_confidence: float
) -> list[tuple[str, str]]:
    """Return column pairs that may have a functional dependency. All other pairs provably have too many violations.

    One hash bit splits the values of B into two buckets. For a given A, all rows with the most frequent B fall in
    the same bucket, so the smaller bucket's size is a lower bound on violations of "A determines B". This needs only
    a few counters per value of A, whereas two unrelated columns have nearly one distinct value pair per row.
    """
    fields = normalized.columns
    bits = range(NUM_HASH_SPLITS)
    hashes = {f"{name}_hash": only_if(isnotnull(name), F.hash(name)) for name in fields}
    bucket_counts = (
        normalized.withColumns(hashes)
        .unpivot(list(hashes), fields, "source", "value")
        .filter(isnotnull("value"))
        .groupBy("source", "value")
        .agg(
            *(count(f"{name}_hash").alias(name) for name in fields),
            *(
                F.sum(getbit(f"{name}_hash", lit(bit))).alias(f"{name}_{bit}")
                for name in fields
                for bit in bits
            ),
        )
    )

    def compute_confidence_upper_bound(target: str) -> Column:
        smaller_bucket_sizes = (
            least(f"{target}_{bit}", col(target) - col(f"{target}_{bit}"))
            for bit in bits
        )
        return 1 - safe_divide(F.sum(greatest(*smaller_bucket_sizes)), F.sum(target))

    candidate_flags = (
        (compute_confidence_upper_bound(name) >= min_confidence).alias(name)
        for name in fields
    )
    flags_by_source = bucket_counts.groupBy("source").agg(*candidate_flags).collect()
    candidate_pairs = {
        (row.source, target)
        for row in flags_by_source
        for target in fields
        if row[target]
    }
    return [
        pair
        for pair in combinations(fields, 2)
        if pair in candidate_pairs or pair[::-1] in candidate_pairs
    ]


def _suggest_dependency_rules(
    normalized: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Test each column pair for a functional dependency in both directions.

    A row violates "A determines B" if its B isn't the most frequent for its A. A nearly unique A trivially
    determines every column, and every column trivially determines a nearly constant B. A dependency is therefore
    kept only if the violation rate among rows that repeat an A is under half the baseline error rate of always
    predicting the most frequent B.
    """
    pair_structs = (
        struct(
            lit(pair_index).alias("pair"),
            col(left_column).alias("one"),
            col(right_column).alias("other"),
        )
        for pair_index, (left_column, right_column) in enumerate(column_pairs)
    )
    # Compute each co-occurrence count once and reuse it for both directions.
    determinant_counts = (
        normalized.select(inline(array(*pair_structs)))
        .dropna()
        .groupBy("pair", "one", "other")
        .count()
        .select(
            "pair", "count", posexplode(array("one", "other")).alias("side", "source")
        )
        .groupBy("pair", "side", "source")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("agreeing"))
    )
    column_names = lit(list(map(list, column_pairs)))[col("pair")]
    candidates = determinant_counts.groupBy("pair", "side").agg(
        column_names[1 - col("side")].alias("column_name"),
        lit("depends_on").alias("check_kind"),
        column_names[col("side")].alias("detail"),
        F.sum("rows").alias("rows_checked"),
        F.sum(col("rows") - col("agreeing")).alias("violations"),
        F.sum(col("rows") - 1).alias("repeats"),
        F.max("rows").alias("commonest_source"),
    )
    target_mode_count = F.sum("commonest_source").over(
        Window.partitionBy("pair")
    ) - col("commonest_source")
    with_baseline = candidates.withColumn(
        "guessing_misses", 1 - safe_divide(target_mode_count, "rows_checked")
    )
    return with_baseline.filter(
        2 * safe_divide("violations", "repeats") < col("guessing_misses")
    )
