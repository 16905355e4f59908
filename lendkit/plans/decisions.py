"""What the default model means for the business: whom to grant a loan, what to set aside, what to tell applicants."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.functions.columns import finite, interest_payable
from lendkit.operators.dedup import unique_loans
from lendkit.operators.features import input_slots, scaled_array
from lendkit.operators.models import score_with_all
from lendkit.operators.ranking import with_positions
from lendkit.plans.model_checks import out_of_fold_scores
from lendkit.plans.modeling import book_model
from lendkit.schema import LOAN_COLUMN_NAMES
from lendkit.session import new_output_dir
from lendkit.sources.feed import delivered_fields
from lendkit.sources.tables import read_loan_lines, read_loans


def _total(amount: Column) -> Column:
    """Sum of the amounts that are numbers; 0 if there are none."""
    return F.coalesce(F.sum(finite(amount)), F.lit(0.0))


def approval_profit_curve(spark: SparkSession, data_dir: str, output_dir: str | None = None, steps: int = 20) -> DataFrame:
    """Interest earned and principal lost had only the safest part of the loan book been granted.

    Loans are ranked by the default probability from a model that never saw
    them, lowest first, ties by ``loan_id``; loans that no model could score
    come last.  One row per ``approved_pct`` (5, 10, .. 100 with 20 steps) with
    ``loans, defaults, interest_earned`` by the loans that were repaid,
    ``principal_lost`` on those that were not, ``profit``, and ``best`` for the
    most profitable share (the smaller one of equals).
    """
    run_dir = output_dir or new_output_dir(spark, "approval_profit_curve")
    scores = out_of_fold_scores(spark, data_dir, run_dir).select("loan_id", "score")
    book = unique_loans(read_loans(spark, data_dir), ["total_loan", "year_of_loan", "monthly_payment", "is_default"])
    lost = F.col("is_default") == 1
    amounts = book.join(scores, "loan_id", "left").select(
        "loan_id",
        "score",
        lost.cast("int").alias("defaults"),
        F.when(~lost, finite(interest_payable())).alias("interest_earned"),
        F.when(lost, finite("total_loan")).alias("principal_lost"),
    )
    ranked = with_positions(amounts, [F.asc_nulls_last("score"), F.asc("loan_id")], f"{run_dir}/ranked")
    # The first step whose share, rounded up to whole loans, takes the loan in.
    step = F.expr(f"(position - 1) * {steps} div {ranked.count()} + 1") if not ranked.isEmpty() else F.lit(1)
    sums = ["defaults", "interest_earned", "principal_lost"]
    parts = ranked.groupBy(step.cast("bigint").alias("step")).agg(F.count(F.lit(1)).alias("loans"), *[F.sum(c).alias(c) for c in sums])
    so_far = Window.orderBy("step")
    curve = spark.range(1, steps + 1).withColumnRenamed("id", "step").join(parts, "step", "left")
    curve = curve.select(
        (F.col("step") * 100 / steps).cast("int").alias("approved_pct"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ["loans", *sums]],
    ).withColumn("profit", F.col("interest_earned") - F.col("principal_lost"))
    place = F.row_number().over(Window.orderBy(F.desc("profit"), "approved_pct"))
    return curve.withColumn("best", place == 1)


def match_default_rate(scored_book: DataFrame) -> Column:
    """``score`` corrected to the real chance of default, as a column over ``score``.

    Training weights make a model overstate defaults, and regularisation draws
    its scores together.  A logistic regression of the outcome on the log-odds
    of the score, fitted on the book without weights, undoes both.
    """
    kept = F.least(F.greatest(F.col("score"), F.lit(1e-12)), F.lit(1 - 1e-12))
    log_odds = F.ln(kept / (1 - kept))
    book = scored_book.select("is_default", array_to_vector(F.array(log_odds)).alias("log_odds"))
    fitted = LogisticRegression(featuresCol="log_odds", labelCol="is_default").fit(book)
    return 1 / (1 + F.exp(-(F.lit(float(fitted.intercept)) + F.lit(float(fitted.coefficients[0])) * log_odds)))


def feed_loss_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Expected default losses of the current feed loans per grade, to set aside provisions.

    Each loan counts with its default probability, corrected to how often
    loans of the book default; a default loses the whole principal.  Returns
    ``class, loans, principal, expected_defaults, expected_loss``; loans
    without a grade have a row of their own.
    """
    _, model, book, feed = book_model(spark, data_dir, output_dir or new_output_dir(spark, "feed_loss_forecast"))
    chance = match_default_rate(score_with_all([({}, model)], book))
    loans = score_with_all([({}, model)], feed, ("delivered",)).select("delivered.class", "delivered.total_loan", chance.alias("chance"))
    return loans.groupBy("class").agg(
        F.count(F.lit(1)).alias("loans"),
        _total(F.col("total_loan")).alias("principal"),
        F.sum("chance").alias("expected_defaults"),
        _total(F.col("chance") * F.col("total_loan")).alias("expected_loss"),
    )


def decline_reasons(spark: SparkSession, data_dir: str, output_dir: str | None = None, most: int = 3) -> DataFrame:
    """The attributes that raised the predicted risk most, for every feed loan the default model flags.

    An attribute's effect is how far it moves the log-odds of default from
    those of a loan that is average in everything; the slots of a one-hot
    attribute count together.  Returns ``loan_id, reason_rank, column_name,
    value, effect`` for up to ``most`` positive effects a loan, largest first,
    ties by name.  ``value`` is the field's text as delivered, null if empty.
    """
    features, model, _, feed = book_model(spark, data_dir, output_dir or new_output_dir(spark, "decline_reasons"))
    scored = score_with_all([({}, model)], feed, ("loan_id", "delivered", "scaled"))
    flagged = scored.where("prediction = 1").select("loan_id", "delivered.line_id", scaled_array().alias("slots"))
    weights = [float(w) for w in model.coefficients]
    effects = []
    for name, start, width in input_slots(features):
        terms = [F.get("slots", F.lit(i)) * F.lit(weights[i]) for i in range(start, start + width) if weights[i]]
        if terms:
            effects.append(F.struct((-sum(terms[1:], terms[0])).alias("lowered"), F.lit(name).alias("column_name")))
    if not effects:
        effects = [F.struct(F.lit(0.0).alias("lowered"), F.lit("").alias("column_name"))]
    raised = F.slice(F.array_sort(F.filter(F.array(*effects), lambda e: e["lowered"] < 0)), 1, most)
    reasons = flagged.select("loan_id", "line_id", F.posexplode(raised).alias("place", "reason"))
    lines = read_loan_lines(spark, data_dir).select("line_id", "line")
    told = reasons.join(lines, "line_id").withColumn("fields", delivered_fields("line"))
    value = F.coalesce(*[F.when(F.col("reason.column_name") == c, F.col(f"fields.{c}")) for c in LOAN_COLUMN_NAMES])
    return told.select(
        "loan_id",
        (F.col("place") + 1).alias("reason_rank"),
        "reason.column_name",
        F.nullif(value, F.lit("")).alias("value"),
        (-F.col("reason.lowered")).alias("effect"),
    )
