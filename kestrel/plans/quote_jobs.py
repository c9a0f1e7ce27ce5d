"""Quote-log jobs over a folder of tables (``quote_train``, ``quote_test``).

Each function takes a session and the folder holding the tables, reads what
it needs and returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.quote import ATTRIBUTE_FIELDS, OPTION_FIELDS, is_purchase, is_quote, is_valid_quote_row
from kestrel.operators.customer import with_codes
from kestrel.operators.ordering import neighbours_in_group
from kestrel.operators.walks import step_gaps
from kestrel.plans import cost_model
from kestrel.plans import features as feat
from kestrel.plans import policy_model
from kestrel.plans import records as rec
from kestrel.sources.quotes import quote_log_counts as _log_counts
from kestrel.sources.quotes import valid_quote_rows
from kestrel.sources.tables import read_table


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return valid_quote_rows(read_table(spark, folder, "quote_train"))


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return valid_quote_rows(read_table(spark, folder, "quote_test"))


def quote_rows_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid rows of the training log (invalid lines left out)."""
    return _train(spark, folder)


def quote_log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in the training log and distinct valid customers."""
    return _log_counts(read_table(spark, folder, "quote_train"))


def quote_row_codes(spark: SparkSession, folder: str) -> DataFrame:
    return feat.quote_row_codes(_train(spark, folder))


def customer_features_train(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled 39-column feature table of the training log."""
    return feat.customer_features(_train(spark, folder), mode="train")


def customer_features_test(spark: SparkSession, folder: str) -> DataFrame:
    """The 39-column feature table of the unlabelled log, label columns fixed."""
    return feat.customer_features(_test(spark, folder), mode="test")


def feature_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Training features rendered as feature-file lines."""
    return feat.feature_lines(customer_features_train(spark, folder))


def customer_quote_cost_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_quote_cost_stats(_train(spark, folder))


def customer_cost_extreme_policies(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_cost_extreme_policies(_train(spark, folder))


def customer_boundary_policies(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_boundary_policies(_train(spark, folder))


def customer_purchase_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_purchase_outcome(_train(spark, folder))


def customer_quote_days(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_quote_days(_train(spark, folder))


def customer_latest_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_latest_attributes(_train(spark, folder))


def customer_constancy_flags(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_constancy_flags(_train(spark, folder))


def customer_how_long(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_step_walks(_train(spark, folder)).select("customer_id", "how_long")


def customer_how_prev_policy(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_step_walks(_train(spark, folder)).select("customer_id", "how_prev_policy")


def customer_step_walks_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_step_walks(_train(spark, folder), step_order="numeric")


def purchased_policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feat.purchased_policy_counts(_train(spark, folder))


def first_purchase_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each training customer's first purchase row."""
    return rec.first_matching_record(_train(spark, folder))


def last_quote_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each test customer's last row in file order."""
    return rec.last_record(_test(spark, folder))


def approx_distinct_quote_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct customers among valid training rows."""
    est = F.approx_count_distinct("customer_id", rsd=0.01)
    return _train(spark, folder).agg(est.alias("est_customers"))


def purchase_policy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted policy per test customer from a ranker fitted on training histories."""
    train = _train(spark, folder)
    model = policy_model.fit(train)
    return policy_model.predict(model, _test(spark, folder), policy_model.option_domain(train))


def purchase_policy_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out exact-match accuracy of the policy model next to the last-quote baseline."""
    return policy_model.holdout_accuracy(_train(spark, folder))


def customer_step_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per training customer: count, total and largest same-day gap between consecutive quotes."""
    h = with_codes(_train(spark, folder))
    return step_gaps(h.select("customer_id", "line_no", "shopping_pt", "record_type", "day", "minute_of_day"))


def option_switches_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Per option, customers by the value last quoted and the value bought."""
    options = F.struct(*OPTION_FIELDS)
    quoted = F.max_by(options, F.when(is_quote(), F.col("line_no"))).alias("quoted")
    bought = F.min_by(options, F.when(is_purchase(), F.col("line_no"))).alias("bought")
    both = _train(spark, folder).groupBy("customer_id").agg(quoted, bought).where("quoted is not null and bought is not null")
    pairs = F.array(*(F.struct(F.lit(o).alias("option"), F.col(f"quoted.{o}").alias("quoted_value"), F.col(f"bought.{o}").alias("bought_value"))
                      for o in OPTION_FIELDS))
    return both.select(F.inline(pairs)).groupBy("option", "quoted_value", "bought_value").agg(F.count("*").alias("customers"))


def purchase_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """What every customer of both logs is expected to pay, each by a model fitted on others."""
    train, test = (cost_model.cost_histories(h) for h in (_train(spark, folder), _test(spark, folder)))
    model = cost_model.fit_cost_model(train)
    both = [cost_model.expected_costs(model, h, seen).select(F.lit(name).alias("log"), "customer_id", "expected_cost")
            for name, h, seen in (("train", train, True), ("test", test, False))]
    return both[0].union(both[1])


def purchase_cost_errors(spark: SparkSession, folder: str) -> DataFrame:
    """One row: mean absolute error of the expected costs, next to that of repeating the last quote."""
    histories = cost_model.cost_histories(_train(spark, folder)).where("paid is not null")
    costs = cost_model.expected_costs(cost_model.fit_cost_model(histories), histories, seen=True)
    return histories.join(costs, "customer_id").agg(
        F.count("*").alias("customers"), F.avg(F.abs(F.col("paid") - F.col("expected_cost"))).alias("model_error"),
        F.avg(F.abs(F.col("paid") - F.col("last"))).alias("last_quote_error"))


def option_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How the quoted price moves when a customer's next quote differs in one policy option alone.

    Values compare as the text in the log; a change back is a row of its own.
    """
    quotes = read_table(spark, folder, "quote_train").where(is_valid_quote_row() & is_quote())
    pairs = neighbours_in_group(quotes, "customer_id", ["cost", *ATTRIBUTE_FIELDS, *OPTION_FIELDS])
    same = F.lit(True)
    for name in ATTRIBUTE_FIELDS:
        same &= F.col(f"earlier.{name}").eqNullSafe(F.col(f"later.{name}"))
    options = F.array(*(F.struct(F.lit(o).alias("option"), F.col(f"earlier.{o}").alias("from_value"), F.col(f"later.{o}").alias("to_value"))
                        for o in OPTION_FIELDS))
    changed = F.filter(options, lambda o: ~o.from_value.eqNullSafe(o.to_value))
    change = F.col("later.cost").cast("long") - F.col("earlier.cost").cast("long")
    single = pairs.where(same).select(changed.alias("changed"), change.alias("change")).where(F.size("changed") == 1)
    return single.select(F.col("changed")[0].alias("o"), "change").groupBy("o.option", "o.from_value", "o.to_value").agg(
        F.count("*").alias("changes"), F.avg("change").alias("mean_change"))


def quote_log_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute, how far the customers of the test log differ from those of the training log.

    ``distance`` is half the summed difference of the values' shares (0 alike, 1 nothing in
    common), ``unseen_share`` the part of test customers with a value that training never saw.
    """
    def customers(h: DataFrame, name: str) -> DataFrame:
        last = h.where(is_quote()).groupBy("customer_id").agg(F.max_by(F.struct(*ATTRIBUTE_FIELDS), "line_no").alias("last"))
        values = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(f"last.{a}").cast("string").alias("value")) for a in ATTRIBUTE_FIELDS))
        return last.select(F.inline(values), F.lit(name).alias("log"))

    rows = customers(_train(spark, folder), "train").union(customers(_test(spark, folder), "test"))
    counts = rows.groupBy("attribute", "value").agg(*(F.count_if(F.col("log") == name).alias(name) for name in ("train", "test")))
    totals = counts.groupBy("attribute").agg(F.sum("train").alias("all_train"), F.sum("test").alias("all_test"))
    shares = counts.join(F.broadcast(totals), "attribute").where("all_train > 0 and all_test > 0")  # a row for each attribute
    train, test = F.col("train") / F.col("all_train"), F.col("test") / F.col("all_test")
    drift = shares.groupBy("attribute").agg(
        (F.sum(F.abs(train - test)) / 2).alias("distance"), F.sum(F.when(F.col("train") == 0, test).otherwise(0.0)).alias("unseen_share"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, ATTRIBUTE_FIELDS))).alias("attribute"))
    return names.join(drift, "attribute", "left")
