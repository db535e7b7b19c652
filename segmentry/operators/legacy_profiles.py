"""Legacy language profiles, for comparison with output saved before profiles became order-independent.

A user's vector ``a`` starts as the 0/1 flags of their first question. Each subsequent question ``b`` updates it to
``(a0 + b0, a1 + b1, a2 + a2)``, normalized to percentages. The result depends on question order, ignores php on
all but the first question, and stays on a 0/1 scale for users with a single question.

Most users have few questions, which are collected and folded sequentially. High-volume users are hot keys whose
questions must not be collected in one task. Writing ``a`` as ``(x0, x1, x2) / h`` makes each update linear in
``(x0, x1, x2, h)``, so their fold becomes a product of 4 x 4 matrices. Partial products over line ranges are
computed in parallel and combined in order. Both methods use every question and differ only by rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from segmentry.functions.vectors import vector_sum
from segmentry.operators.skew import skew_join
from segmentry.workspace import checkpoint

# Groups collected into an array have at most 2 ** GROUP_BITS rows.
GROUP_BITS = 14
MATRIX_SIZE = 4


def folded_profiles(flagged: DataFrame, group_bits: int = GROUP_BITS) -> DataFrame:
    """Compute ``n_questions``, flag totals (``counts``) and the legacy profile (``features``) per ``user_id``.

    ``flagged`` has one row per question, with three ``flags`` and a unique ``line_no`` that defines the order.
    """
    questions = checkpoint(flagged.select("user_id", "line_no", "flags"))
    totals = [count("*").alias("n_questions"), vector_sum("flags", 3).alias("counts")]
    user_stats = questions.groupBy("user_id").agg(*totals, *_position_aggregates())
    hot_users = checkpoint(user_stats.filter(col("n_questions") > 2**group_bits))
    first_line, last_line = hot_users.agg(
        F.min("first_line"), F.max("last_line")
    ).first()
    if first_line is None:
        return questions.groupBy("user_id").agg(*totals, _fold_sequentially())

    joined = skew_join(questions, hot_users.drop("n_questions", "counts"), "user_id")
    is_hot_user = col("first_line").isNotNull()
    regular_profiles = (
        joined.filter(~is_hot_user)
        .groupBy("user_id")
        .agg(*totals, _fold_sequentially())
    )
    hot_profiles = _fold_by_matrices(
        joined.filter(is_hot_user), last_line - first_line, group_bits
    )
    return regular_profiles.unionByName(
        hot_users.join(hot_profiles, "user_id").select(regular_profiles.columns)
    )


def _fold_sequentially() -> Column:
    def merge(acc: Column, flags: Column) -> Column:
        components = [acc[0] + flags[0], acc[1] + flags[1], acc[2] + acc[2]]
        total = components[0] + components[1] + components[2]
        return when(total == 0, acc).otherwise(
            array(*[component / total * 100 for component in components])
        )

    sorted_flags = sort_array(collect_list(struct("line_no", "flags")))["flags"]
    return aggregate(
        F.slice(sorted_flags, 2, count("*").cast("int")), sorted_flags[0], merge
    ).alias("features")


def _position_aggregates() -> list[Column]:
    """Return aggregates for the line numbers of a user's first, last, first php and first scala/java questions."""
    return [
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        expr("min(line_no) FILTER (WHERE flags[2] > 0)").alias("first_php"),
        expr("min(line_no) FILTER (WHERE flags[0] + flags[1] > 0)").alias(
            "first_other"
        ),
    ]


def _fold_by_matrices(
    questions: DataFrame, line_span: int, group_bits: int
) -> DataFrame:
    matrices = questions.select(
        "user_id", col("line_no").alias("place"), _transition_matrix().alias("matrix")
    )
    while line_span >= 2**group_bits:
        matrices = matrices.groupBy(
            "user_id", shiftright("place", group_bits).alias("place")
        ).agg(_ordered_product())
        line_span = (line_span >> group_bits) + 1
    product = matrices.groupBy("user_id").agg(_ordered_product())
    *components, h = [
        col("matrix")[row * MATRIX_SIZE + MATRIX_SIZE - 1] for row in range(MATRIX_SIZE)
    ]
    return product.select(
        "user_id", array(*[component / h for component in components]).alias("features")
    )


def _transition_matrix() -> Column:
    """Build a question's row-major transition matrix for ``(x0, x1, x2, h)``, which starts at ``(0, 0, 0, 1)``."""
    scala, java, php = (col("flags")[idx] for idx in range(3))
    starts_with_php = col("first_php").eqNullSafe(col("first_line"))
    # Skip the doubling when x2 is always 0, or its coefficient would dominate the other entries of the product.
    php_factor = when(starts_with_php, 2.0).otherwise(0.0)

    def build_matrix(*rows: list[Column | int]) -> Column:
        return array(*[lit(entry) for row in rows for entry in row]).cast(
            "array<double>"
        )

    initial = build_matrix(
        [0, 0, 0, scala], [0, 0, 0, java], [0, 0, 0, php], [0, 0, 0, 1]
    )
    update = build_matrix(
        [100, 0, 0, 100 * scala],
        [0, 100, 0, 100 * java],
        [0, 0, 100 * php_factor, 0],
        [1, 1, php_factor, scala + java],
    )
    identity = build_matrix([1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1])
    return (
        when(col("line_no") == col("first_line"), initial)
        .when(starts_with_php | (col("line_no") >= col("first_other")), update)
        .otherwise(identity)  # The profile is still all zeros.
    )


def _ordered_product() -> Column:
    """Multiply a group's matrices in ``place`` order. Only ratios matter, so rescale to avoid overflow."""
    entries = [
        " + ".join(
            f"step.matrix[{row * MATRIX_SIZE + inner}] * so_far[{inner * MATRIX_SIZE + column}]"
            for inner in range(MATRIX_SIZE)
        )
        for row in range(MATRIX_SIZE)
        for column in range(MATRIX_SIZE)
    ]
    identity = ", ".join(
        f"{int(row == column)}D"
        for row in range(MATRIX_SIZE)
        for column in range(MATRIX_SIZE)
    )
    last_row_sum = " + ".join(
        f"so_far[{MATRIX_SIZE * (MATRIX_SIZE - 1) + column}]"
        for column in range(MATRIX_SIZE)
    )
    rescaled = ", ".join(f"({entry}) / ({last_row_sum})" for entry in entries)
    matrices = "sort_array(collect_list(struct(place, matrix)))"
    return expr(
        f"aggregate({matrices}, array({identity}), (so_far, step) -> array({rescaled}))"
    ).alias("matrix")
