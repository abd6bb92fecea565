"""Segment reports and campaign economics on a small hand-built customer table."""

from __future__ import annotations

import pytest

from patronage.operators import campaigns, segments

CUSTOMERS = [  # customer_id, segment, predicted_clv, recency, frequency, monetary, health_score
    (1, "Champions", 100.0, 2, 9, 900.0, 90.0),
    (2, "Champions", 50.0, 4, 7, 500.0, 80.0),
    (3, "At Risk", 30.0, 200, 6, 300.0, 30.0),
    (4, "Hibernating", 10.0, 400, 1, 20.0, 10.0),
    (5, "Unlisted Segment", 5.0, 50, 2, 40.0, 40.0),
]
SCHEMA = ("customer_id bigint, segment string, predicted_clv double, recency bigint, frequency bigint, "
          "monetary double, health_score double")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, SCHEMA)


@pytest.fixture(scope="module")
def rules(spark):
    rows = [("Champions", 1, "best", "vip", "Email , SMS", "retain"),
            ("Loyal Customers", 2, "loyal", "rewards", "Email,App", "grow"),
            ("At Risk", 3, "drifting", "win back", "Email", "urgent"),
            ("Other", 4, "everyone else", "standard", "Email", "observe")]
    return spark.createDataFrame(rows, "segment string, position int, who string, strategy string, "
                                       "channels string, priority string")


def test_priority_actions_keep_empty_segments(customers):
    got = [tuple(r) for r in campaigns.priority_actions(customers).orderBy("action_rank").collect()]
    assert got == [(1, "Champions", 2, 150.0), (2, "Loyal Customers", 0, 0.0), (3, "At Risk", 1, 30.0)]


def test_playbook_order_fallback_and_channels(customers, rules):
    book = campaigns.marketing_playbook(customers, rules)
    got = [(r["segment"], r["position"], r["customers"], r["who"]) for r in book.orderBy("position", "segment").collect()]
    assert got[0] == ("Champions", 1, 2, "best") and got[1] == ("At Risk", 3, 1, "drifting")
    assert {g[0] for g in got[2:]} == {"Hibernating", "Unlisted Segment"}
    assert all(g[1] == 5 and g[3] == "everyone else" for g in got[2:])
    channels = campaigns.playbook_channels(book).where("segment = 'Champions'").orderBy("channel_position")
    assert [r["channel"] for r in channels.collect()] == ["Email", "SMS"]


def test_campaign_roi_zero_plan_costs_one(spark, customers):
    plans = spark.createDataFrame([(1, 0.0, 0.0, 0.0, None), (2, 20.0, 10.0, 15.0, 0.25)],
                                  "plan_id bigint, budget_pct double, discount_pct double, "
                                  "retention_pct double, margin double")
    rows = {r["plan_id"]: r for r in campaigns.campaign_roi(customers, plans).collect()}
    zero = rows[1]
    assert (zero["extra_revenue"], zero["total_cost"], zero["profit"], zero["roi_pct"]) == (0.0, 1.0, 0.0, 0.0)
    v, vr = 195.0, 40.0
    lift = v * (0.6 * 0.2 + 0.8 * 0.1)
    kept = 0.15
    spend = 0.012 * v * 0.2 + 0.40 * lift * 0.1 + 0.10 * vr * kept
    revenue = lift + vr * kept
    assert rows[2]["extra_revenue"] == pytest.approx(round(revenue, 2))
    assert rows[2]["total_cost"] == pytest.approx(round(spend + 1, 2))
    assert rows[2]["retained_customers"] == 0 and rows[2]["risk_customers"] == 2 and rows[2]["customers"] == 5


def test_segment_lookup_and_risk_pool(customers, rules):
    got = {r["segment"]: r for r in segments.segment_lookup(customers, rules).collect()}
    assert got["Loyal Customers"]["customers"] == 0 and got["Loyal Customers"]["mean_clv"] is None
    assert got["Champions"]["share_pct"] == pytest.approx(40.0)
    pool = segments.churn_exposure(customers).first()
    assert (pool["customers"], pool["total_clv"]) == (2, 40.0)
    summary = segments.executive_summary(customers).first()
    assert summary["top_segment"] == "Champions"
    assert summary["top_share_pct"] == pytest.approx(100 * 150 / 195)


def test_segment_insight_sentences_state_the_rounded_figures(customers):
    rows = {r["segment"]: r for r in segments.segment_insights(customers).collect()}
    champions = rows["Champions"]
    assert champions["customers"] == 2 and champions["customer_pct"] == pytest.approx(40.0)
    assert champions["clv_share_pct"] == pytest.approx(100 * 150 / 195)
    sentence = champions["sentence"]
    assert sentence.startswith("Champions") and "2 customers" in sentence
    assert "40%" in sentence and "75" in sentence and "77%" in sentence
