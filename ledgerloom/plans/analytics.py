"""Approximate aggregates, rankings, document chains, the payment-delay model
and the sales forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import code, days_between, month_start
from ..operators.components import connected_components
from ..operators.exits import PURCHASE_POSTING_EVENTS, SALES_POSTING_EVENTS, TRANSFER_POSTING_EVENTS
from ..session import stored, work_path
from ..sources.landing import Landing
from .sales import sales_analysis


def approx_distinct_customers_by_month(spark, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct paying customers per company and month (HyperLogLog++)."""
    pay = Landing(spark, root).current("cust_ledger_entries").where(F.col("documentType") == "Payment")
    return pay.groupBy(
        "bcCompanyId", F.year("postingDate").alias("periodYear"), F.month("postingDate").alias("periodMonth")
    ).agg(F.approx_count_distinct(code("customerNumber"), rsd).cast("bigint").alias("customerCount"))


def approx_gl_amount_quantiles(spark, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posting size per company and account."""
    gl = Landing(spark, root).current("gl_entries").select(
        "bcCompanyId", code("accountNumber").alias("accountNumber"), F.abs(F.col("amount")).cast("double").alias("size")
    ).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = gl.groupBy("bcCompanyId", "accountNumber").agg(F.count("size").alias("entryCount"), q.alias("_q"))
    return agg.select(
        "bcCompanyId", "accountNumber", "entryCount",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


POSTING_EVENTS = SALES_POSTING_EVENTS + PURCHASE_POSTING_EVENTS + TRANSFER_POSTING_EVENTS


def document_chain_components(spark, root: str) -> DataFrame:
    """Group documents that descend from one another (order, shipment, invoice, ...) into chains."""
    lake = Landing(spark, root)
    events = lake.raw("document_events")
    ev = events.where(F.col("eventType").isin(*POSTING_EVENTS))
    inv = lake.current("posted_sales_invoices")
    orders = lake.resolved("sales_orders")
    edges = (
        ev.select("bcCompanyId", code("sourceDocumentNumber").alias("src"), code("documentNumber").alias("dst"))
        .unionByName(ev.select("bcCompanyId", code("sourceDocumentNumber").alias("src"),
                               code("resultDocumentNumber").alias("dst")))
        .unionByName(inv.select("bcCompanyId", code("orderNumber").alias("src"), code("number").alias("dst")))
    )
    edges = edges.where(
        F.col("src").isNotNull() & (F.col("src") != "") & F.col("dst").isNotNull() & (F.col("dst") != "")
    )
    node_cols = [
        events.select("bcCompanyId", F.explode(F.array(
            code("documentNumber"), code("sourceDocumentNumber"), code("resultDocumentNumber"))).alias("node")),
        inv.select("bcCompanyId", code("number").alias("node")),
        inv.select("bcCompanyId", code("orderNumber").alias("node")),
        orders.select("bcCompanyId", code("number").alias("node")),
    ]
    nodes = node_cols[0]
    for n in node_cols[1:]:
        nodes = nodes.unionByName(n)
    nodes = nodes.where(F.col("node").isNotNull() & (F.col("node") != ""))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("bcCompanyId", "component").agg(F.count(F.lit(1)).alias("componentSize"))
    return labels.join(sizes, ["bcCompanyId", "component"]).select(
        "bcCompanyId", F.col("node").alias("documentNumber"), F.col("component").alias("componentId"),
        "componentSize",
    )


# Prior strength of the shrunk per-group effects of the payment-delay model.
SHRINK = 20.0
MODEL_FEATURES = ("customer", "paymentTermsCode", "postingMonth")


def _invoice_features(lake: Landing) -> DataFrame:
    entries = lake.current("cust_ledger_entries").where(F.col("documentType") == "Invoice")
    customers = lake.current("customer_master").groupBy(
        F.col("bcCompanyId").alias("_cCo"), code("number").alias("_cNum")
    ).agg(F.max("paymentTermsCode").alias("paymentTermsCode"))
    feats = entries.join(
        customers, (entries.bcCompanyId == customers._cCo) & (code(entries.customerNumber) == customers._cNum), "left"
    )
    return feats.select(
        "bcCompanyId", "_environment", "id", "entryNumber", "open", "postingDate", "closedAtDate",
        F.concat_ws("|", "bcCompanyId", code("customerNumber")).alias("customer"),
        F.coalesce(F.col("paymentTermsCode"), F.lit("")).alias("paymentTermsCode"),
        F.month("postingDate").cast("string").alias("postingMonth"),
    )


def fit_payment_delay(train: DataFrame) -> dict:
    """Fit: global median plus additive shrunk effects per feature value (all Spark aggregates)."""
    median = train.agg(F.percentile_approx("label", 0.5, 10000).alias("m")).first()["m"] or 0.0
    effects = {}
    residual = train.withColumn("_res", F.col("label") - F.lit(float(median)))
    for feat in MODEL_FEATURES:
        eff = residual.groupBy(feat).agg(
            (F.sum("_res") / (F.count(F.lit(1)) + F.lit(SHRINK))).alias(f"_eff_{feat}")
        )
        effects[feat] = eff
        residual = residual.join(eff, feat, "left").withColumn(
            "_res", F.col("_res") - F.coalesce(F.col(f"_eff_{feat}"), F.lit(0.0))
        ).drop(f"_eff_{feat}")
    return {"median": float(median), "effects": effects}


def predict_payment_delay(model: dict, rows: DataFrame) -> DataFrame:
    pred = F.lit(model["median"])
    out = rows
    for feat, eff in model["effects"].items():
        out = out.join(eff, feat, "left")
        pred = pred + F.coalesce(F.col(f"_eff_{feat}"), F.lit(0.0))
    return out.withColumn("predictedDaysToPay", F.greatest(pred, F.lit(0.0)).cast("double")).drop(
        *[f"_eff_{f}" for f in model["effects"]]
    )


def settled(invoices: DataFrame) -> DataFrame:
    """Settled invoices with the days that they took to be paid."""
    return invoices.where(~F.col("open")).withColumn("label", days_between("postingDate", "closedAtDate").cast("double")).where("label is not null")


def payment_delay_holdout(training: DataFrame) -> DataFrame:
    """Mean absolute error on a fifth of the invoices, held out by a hash of their id, against predicting the training median."""
    held_out = F.crc32("id") % 5 == 0
    model = fit_payment_delay(training.where(~held_out))
    scored = predict_payment_delay(model, training.where(held_out))
    return scored.agg(
        F.avg(F.abs(F.col("label") - F.col("predictedDaysToPay"))).alias("mae"),
        F.avg(F.abs(F.col("label") - F.lit(model["median"]))).alias("baselineMae"),
        F.count(F.lit(1)).alias("holdoutRows"),
    )


def payment_delay_model(spark, root: str, model_path: str | None = None) -> DataFrame:
    """Learn days-to-pay from settled invoices and predict it for open invoices.

    The fitted effects, the holdout error and the predictions are stored under ``model_path``.
    """
    path = model_path or work_path(spark, "payment_delay")
    invoices = stored(_invoice_features(Landing(spark, root)), "invoice_features")
    training = settled(invoices)
    model = fit_payment_delay(training)
    model["effects"] = {feat: stored(eff, "effects", f"{path}/effects/{feat}") for feat, eff in model["effects"].items()}
    stored(payment_delay_holdout(training).withColumn("median", F.lit(model["median"])), "metrics", f"{path}/metrics")
    predicted = predict_payment_delay(model, invoices.where("open")).select("bcCompanyId", "_environment", "id", "entryNumber", "predictedDaysToPay")
    return stored(predicted, "predictions", f"{path}/predictions")


def monthly_net_sales(spark, root: str) -> DataFrame:
    sa = sales_analysis(spark, root)
    return sa.groupBy("bcCompanyId", month_start("postingDate").alias("periodStart")).agg(
        F.sum("lineAmount").cast("double").alias("netSales")
    ).where(F.col("periodStart").isNotNull())


def seasonal_forecast(monthly: DataFrame, horizon: int = 3, cutoff_months_back: int = 0) -> DataFrame:
    """Forecast the months after the last month that any company has (optionally after holding months back).

    Monthly sales are noisy, so the forecast is the mean of two estimates: the
    level of the last twelve months since the first sale (a month without sales
    counts as zero) and the same month a year earlier (seasonal naive, also returned as
    the benchmark). Everything is a join or aggregate over the
    small per-company monthly table.
    """
    last = monthly.agg(F.max("periodStart")).first()[0]
    known = monthly.withColumn("_cut", F.add_months(F.lit(last).cast("date"), -cutoff_months_back)).where(F.col("periodStart") <= F.col("_cut"))
    lag_months = F.months_between("_cut", "periodStart")
    level = known.groupBy("bcCompanyId").agg(
        (F.coalesce(F.sum(F.when(lag_months < 12, F.col("netSales"))), F.lit(0.0))
         / F.least(F.lit(12.0), F.max(lag_months) + 1)).alias("_level")
    )
    cuts = known.select("bcCompanyId", "_cut").distinct()
    steps = cuts.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "periodStart", F.add_months("_cut", F.col("_h"))
    ).withColumn("_base", F.add_months("periodStart", -12))
    base = known.select("bcCompanyId", F.col("periodStart").alias("_base"), F.col("netSales").alias("_baseSales"))
    out = steps.join(base, ["bcCompanyId", "_base"], "left").join(level, "bcCompanyId", "left")
    return out.select(
        "bcCompanyId", "periodStart",
        ((F.col("_level") + F.coalesce(F.col("_baseSales"), F.col("_level"))) / 2).cast("double").alias("forecastAmount"),
        F.coalesce(F.col("_baseSales"), F.lit(0.0)).alias("seasonalNaive"),
    )


def forecast_backtest(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Absolute errors of the forecast and of repeating last year's month, refitted without the last months and summed over all of them.

    A month without sales counts as zero.
    """
    actual = monthly.select("bcCompanyId", "periodStart", F.col("netSales").alias("_actual"))
    tried = seasonal_forecast(monthly, horizon, cutoff_months_back=horizon).join(actual, ["bcCompanyId", "periodStart"], "left")
    error = lambda c: F.coalesce(F.sum(F.abs(F.coalesce("_actual", F.lit(0.0)) - F.col(c))), F.lit(0.0))
    return tried.agg(error("forecastAmount").alias("forecastError"), error("seasonalNaive").alias("seasonalNaiveError"))


def sales_forecast(spark, root: str, horizon: int = 3, output_path: str | None = None) -> DataFrame:
    """Monthly net sales forecast per company for the months after the data ends; stored with its backtest error."""
    # A tiny table that the forecast and its backtest read many times.
    monthly = stored(monthly_net_sales(spark, root), "monthly_sales")
    output_path = output_path or work_path(spark, "sales_forecast")
    stored(forecast_backtest(monthly, horizon), "backtest", f"{output_path}/backtest")
    result = seasonal_forecast(monthly, horizon).select("bcCompanyId", "periodStart", "forecastAmount")
    return stored(result, "forecast", f"{output_path}/forecast")
