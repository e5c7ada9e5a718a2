"""Monitoring reports for the bidding rules: rejection rates and rule change impact analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from gavelmart.operators.skew import repartition_by_size
from gavelmart.plans.bidding.admission import (
    ALL_RULES,
    Rules,
    StoredTables,
    evaluate_attempts,
)


def daily_verdicts(evaluated: DataFrame) -> DataFrame:
    """Aggregate attempts, distinct users and share of the daily total by bid date and verdict."""
    verdict = coalesce("reason", lit("accepted")).alias("verdict")
    day_total = F.sum("attempts").over(Window.partitionBy("bid_day"))
    return (
        evaluated.groupBy(col("bid_time").cast("date").alias("bid_day"), verdict)
        .agg(count("*").alias("attempts"), count_distinct("user_id").alias("users"))
        .withColumn("day_share", col("attempts") / day_total)
    )


def rule_change_impact(
    attempts: DataFrame,
    ticks: DataFrame,
    stored: StoredTables,
    proposed_rules: Rules,
    current_rules: Rules = ALL_RULES,
) -> DataFrame:
    """Count the attempts whose `verdict` would change under `proposed_rules`, per transition.

    Both rule sets are evaluated in full, so the result includes indirect effects, such as bids
    that a newly accepted bid would outbid.
    """
    row_count = attempts.count()

    def compute_verdicts(rules: Rules, column_name: str) -> DataFrame:
        evaluated = evaluate_attempts(attempts, ticks, stored, rules)
        verdict = coalesce("reason", lit("accepted")).alias(column_name)
        return repartition_by_size(evaluated.select("seq", verdict), ["seq"], row_count)

    return (
        compute_verdicts(current_rules, "verdict")
        .join(compute_verdicts(proposed_rules, "proposed_verdict"), "seq")
        .where(col("verdict") != col("proposed_verdict"))
        .groupBy("verdict", "proposed_verdict")
        .agg(count("*").alias("attempts"))
    )
