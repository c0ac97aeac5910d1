"""Tests that models beat simple baselines on held-out sales, without data leakage."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tests.support.rows import (
    line,
    make_line_df,
    generate_edge_case_lines,
    write_data_dir,
)
from tillroll.models import (
    clustering,
    customer_outlook,
    demand,
    recommendations,
    unusual_baskets,
)
from tillroll.queries import models
from tillroll.queries.models import CUSTOMER_CUTOFF, DEMAND_CUTOFF
from tillroll.queries.tables import posted_lines
from tillroll.workspace import materialize


@pytest.fixture(scope="module")
def sales(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/posted_lines.parquet")


def filter_day_range(
    sales: pd.DataFrame, cutoff: str, start: int, end: int
) -> pd.DataFrame:
    day_offsets = (sales.invoice_date - pd.Timestamp(cutoff)).dt.days
    return sales[(day_offsets >= start) & (day_offsets < end)]


def clipped_log1p(values) -> np.ndarray:
    return np.log1p(np.maximum(np.asarray(values, dtype=float), 0))


def rmsle(predicted, actual) -> float:
    return float(
        np.sqrt(np.mean((clipped_log1p(predicted) - clipped_log1p(actual)) ** 2))
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * (~labels).sum())


def test_lapse_model_matches_recency_baseline_and_is_calibrated(
    spark, sample_dir, sales
):
    result = (
        models.predict_customer_lapse(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
    )
    last_purchase = (
        filter_day_range(sales, CUSTOMER_CUTOFF, -9_999, 0)
        .groupby("customer_id")
        .invoice_date.max()
    )
    recency_days = (
        pd.Timestamp(CUSTOMER_CUTOFF) - last_purchase.dt.normalize()
    ).dt.days
    retained_ids = set(filter_day_range(sales, CUSTOMER_CUTOFF, 0, 90).customer_id)

    assert result.lapsed.to_dict() == {
        customer: customer not in retained_ids for customer in last_purchase.index
    }
    baseline_auc = roc_auc(recency_days[result.index], result.lapsed)
    assert roc_auc(result.lapse_probability, result.lapsed) >= baseline_auc - 0.02
    assert ((result.lapse_probability - result.lapsed) ** 2).mean() < 0.23


def test_spend_model_beats_previous_period_and_constant_baselines(
    spark, sample_dir, sales
):
    result = (
        models.predict_customer_spend(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
    )
    for column, day_range in {
        "previous_spend": (-90, 0),
        "actual_spend": (0, 90),
    }.items():
        spend = (
            filter_day_range(sales, CUSTOMER_CUTOFF, *day_range)
            .groupby("customer_id")
            .total_line_value.sum()
        )
        assert result[column].tolist() == [
            float(spend.get(customer, 0)) for customer in result.index
        ]

    error = rmsle(result.predicted_spend, result.actual_spend)
    assert error < rmsle(result.previous_spend, result.actual_spend)
    assert error < clipped_log1p(result.actual_spend).std()


def test_demand_forecast_beats_last_week_and_constant_baselines(
    spark, sample_dir, sales
):
    result = models.forecast_product_demand(spark, sample_dir).toPandas()

    def get_units(week: int) -> pd.Series:
        week_sales = filter_day_range(sales, DEMAND_CUTOFF, 7 * week, 7 * week + 7)
        return result.stock_code.map(
            week_sales.groupby("stock_code").quantity.sum()
        ).fillna(0)

    assert (
        len(result)
        == 4 * filter_day_range(sales, DEMAND_CUTOFF, -9_999, 0).stock_code.nunique()
    )
    weeks = (
        pd.to_datetime(result.week_start) - pd.Timestamp(DEMAND_CUTOFF)
    ).dt.days // 7
    assert (
        result.actual_units
        == sum(get_units(week) * (weeks == week) for week in range(4))
    ).all()

    error = rmsle(result.forecast_units, result.actual_units)
    assert error < rmsle(get_units(-1), result.actual_units)
    assert error < clipped_log1p(result.actual_units).std()


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample_dir, sales
):
    product_sales = sales.dropna(subset="stock_code")
    history = filter_day_range(product_sales, CUSTOMER_CUTOFF, -9_999, 0)
    past_purchases = history.groupby("customer_id").stock_code.agg(set)
    holdout = filter_day_range(product_sales, CUSTOMER_CUTOFF, 0, 9_999)
    holdout_purchases = set(zip(holdout.customer_id, holdout.stock_code))
    buyer_counts = history.groupby("stock_code").customer_id.nunique()
    popular_codes = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )

    recs_by_customer = defaultdict(dict)
    for customer, rank, code, bought_later in rows(
        models.recommend_products(spark, sample_dir)
    ):
        assert bought_later == ((customer, code) in holdout_purchases)
        recs_by_customer[customer][rank] = code

    assert set(recs_by_customer) == set(past_purchases.index)
    hits = baseline_hits = 0
    for customer, codes_by_rank in recs_by_customer.items():
        eligible = [
            code for code in popular_codes if code not in past_purchases[customer]
        ]
        assert sorted(codes_by_rank) == list(range(1, 11))
        assert len(set(codes_by_rank.values()) & set(eligible)) == 10
        hits += sum(
            (customer, code) in holdout_purchases for code in codes_by_rank.values()
        )
        baseline_hits += sum(
            (customer, code) in holdout_purchases for code in eligible[:10]
        )
    assert hits > 1.3 * baseline_hits


def test_recommendations_use_large_baskets_without_pairwise_expansion(spark):
    large_baskets_df = spark.range(150_000).selectExpr(
        "concat('giant', id % 3) AS customer_id",
        "'1' AS invoice_no",
        "concat('code', id DIV 3 + id % 3 * 5) AS stock_code",
        "TIMESTAMP_NTZ '2011-01-01' AS invoice_date",
    )
    recs_df = recommendations.recommend_products(large_baskets_df, "2011-02-01")
    actual = sorted(rows(recs_df.where("customer_id = 'giant0'"), "stock_code"))
    assert actual == [(f"code{i}",) for i in range(50_000, 50_010)]


def test_recommendations_include_all_unpurchased_products_in_small_catalog(spark):
    purchases = {"all": "ABCD", "most": "ABC", "one": "A"}
    lines = [
        line(customer_id=customer, stock_code=code, invoice_no=None)
        for customer, codes in purchases.items()
        for code in codes
    ]
    recs_df = recommendations.recommend_products(
        make_line_df(spark, lines), "2011-02-01"
    )
    assert sorted(rows(recs_df, "customer_id", "place", "stock_code")) == [
        ("most", 1, "D"),
        ("one", 1, "B"),
        ("one", 2, "C"),
        ("one", 3, "D"),
    ]


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (customer_outlook.predict_customer_lapse, "lapsed"),
        (customer_outlook.predict_customer_spend, "actual_spend"),
        (demand.forecast_product_demand, "actual_units"),
        (recommendations.recommend_products, "bought_later"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(spark, model, outcome):
    all_lines = generate_edge_case_lines()
    history = [row for row in all_lines if str(row["invoice_date"]) < CUSTOMER_CUTOFF]
    with_future, without_future = (
        pd.DataFrame(
            sorted(
                rows(model(make_line_df(spark, lines), CUSTOMER_CUTOFF).drop(outcome))
            )
        )
        for lines in (all_lines, history)
    )
    assert not without_future.empty
    pd.testing.assert_frame_equal(with_future, without_future, rtol=1e-6)


def test_clusters_are_compact(spark, sample_dir):
    result = models.cluster_customers(spark, sample_dir).toPandas()
    points = clipped_log1p(result[["recency", "frequency", "monetary"]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.cluster_no) == set(range(6))

    centroids = np.array(
        [points[result.cluster_no == i].mean(axis=0) for i in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.97
    assert (
        distances[np.arange(len(points)), result.cluster_no].sum()
        <= 0.35 * (points**2).sum()
    )


def test_identical_customers_share_one_cluster(spark):
    identical = [line(customer_id=f"same{i}") for i in range(2_000)]
    others = [line(3**power, customer_id=f"other{power}") for power in range(3, 20)]
    result = clustering.cluster_customers(
        make_line_df(spark, identical + others)
    ).toPandas()
    assert result.cluster_no.nunique() == 6
    assert result[result.customer_id.str.startswith("same")].cluster_no.nunique() == 1


def test_flags_quantity_errors_with_few_false_positives(spark, sample_dir, sales):
    # Inject synthetic data entry errors: multiply the quantities on 40 invoices by 100.
    corrupted_invoices = (
        sales.invoice_no.dropna().drop_duplicates().sample(40, random_state=1).tolist()
    )
    factor = F.when(F.col("invoice_no").isin(corrupted_invoices), 100).otherwise(1)
    lines_df = posted_lines(spark, sample_dir).withColumns(
        {name: F.col(name) * factor for name in ("quantity", "total_line_value")}
    )
    result = unusual_baskets.flag_anomalous_baskets(lines_df).toPandas()
    is_corrupted = result.invoice_no.isin(corrupted_invoices)
    assert result.is_unusual[is_corrupted].mean() >= 0.7
    assert result.is_unusual[~is_corrupted].mean() <= 0.02


def test_anomaly_detection_uses_per_customer_baseline(spark):
    def make_order(customer: str, order_no: int, quantity: int) -> dict:
        value = Decimal("2.50") * quantity
        invoice = f"{customer}{order_no}"
        return line(value, customer_id=customer, invoice_no=invoice, quantity=quantity)

    lines = [make_order("shop", i, 10 + i % 5) for i in range(200)]
    lines += [make_order("chain", i, 1_000 + i) for i in range(20)]
    lines += [make_order("shop", 999, 1_000)]
    flagged_df = unusual_baskets.flag_anomalous_baskets(
        make_line_df(spark, lines)
    ).where("is_unusual")
    assert rows(flagged_df, "invoice_no") == [("shop999",)]


@pytest.mark.parametrize(
    "query",
    [
        models.cluster_customers,
        models.predict_customer_lapse,
        models.predict_customer_spend,
        models.forecast_product_demand,
        models.recommend_products,
        models.flag_unusual_baskets,
    ],
)
@pytest.mark.parametrize(
    "sold",
    [[], [line()], [line(invoice_date="2011-09-30")], generate_edge_case_lines()],
    ids=["empty", "one old line", "one new line", "odd"],
)
def test_outputs_are_finite_for_sparse_or_edge_case_history(
    spark, tmp_path, query, sold
):
    result = query(spark, write_data_dir(tmp_path, posted_lines=sold)).drop(
        "highest_price"
    )
    for row in rows(result):
        assert None not in row
        assert all(np.isfinite(value) for value in row if isinstance(value, float))


def test_themes_are_materialized_per_basket_not_per_line(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "theme" in df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    baskets = {"1": "ABCD", "2": "ABC", None: "AB"}
    lines = [
        line(customer_id=f"c{invoice}", invoice_no=invoice, stock_code=code)
        for invoice, codes in baskets.items()
        for code in codes * 2
    ]
    recs_df = recommendations.recommend_products(
        make_line_df(spark, lines), "2011-02-01", n=1
    )
    assert sorted(rows(recs_df, "customer_id", "stock_code")) == [
        ("c2", "D"),
        ("cNone", "C"),
    ]
    assert set(row_counts) == {3}
