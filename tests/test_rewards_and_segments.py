import pytest

from patronage.operators import rewards as rw
from patronage.operators import segmentation as sg

CATALOG_SCHEMA = ("reward_id string, reward_name string, category string, description string, "
                  "eligibility_tags array<string>, business_priority int, cost_score int, expected_roi double")
FEATURE_SCHEMA = ("Customer_ID string, Membership_Tier string, total_spend double, online_purchase_ratio double, "
                  "reward_utilization_pct double, customer_engagement_score double, loyalty_score double, "
                  "Churn_Risk string, favorite_category string, monetary double")


def _catalog(spark):
    # Made-up rewards exercising each tag rule.
    return spark.createDataFrame([
        ("R1", "Lounge", "Travel", "Lounge visits.", ["travel", "premium"], 9, 7, 0.18),
        ("R2", "Cash", "Cashback", "Money back.", ["cashback"], 8, 4, 0.16),
        ("R3", "Points", "Reward Points", "Bonus points.", ["points"], 7, 5, 0.14),
        ("R4", "App", "Digital", "App bonus.", ["digital"], 3, 2, 0.09),
        ("R5", "Alpha", "Shopping", "Shopping vouchers.", ["shopping"], 6, 3, 0.1),
        ("R6", "Beta", "Shopping", "Shopping vouchers.", ["shopping"], 6, 3, 0.1),
    ], CATALOG_SCHEMA)


def test_eligibility_boundaries(spark):
    feats = spark.createDataFrame([
        ("spend_below", "Silver", 299999.99, 0.5, 50.0, 50.0, 50.0, "Low", "shopping", 1.0),
        ("spend_at", "Silver", 300000.0, 0.5, 50.0, 50.0, 50.0, "Low", "shopping", 1.0),
        ("util_15", None, 0.0, 0.4, 15.0, 50.0, 50.0, "Low", "shopping", 1.0),
        ("util_low", "Gold", 0.0, 0.39, 14.9, 50.0, 0.0, "High", "shopping", 1.0),
    ], FEATURE_SCHEMA)
    cand = rw.with_candidates(feats, _catalog(spark))
    got = {(r["Customer_ID"], r["reward_id"]): r["eligible"] for r in rw.eligibility(cand).collect()}
    assert got[("spend_below", "R1")] is False and got[("spend_at", "R1")] is True
    assert got[("util_15", "R2")] is False and got[("util_15", "R3")] is True and got[("util_15", "R4")] is True
    assert got[("util_low", "R1")] is True and got[("util_low", "R3")] is False
    # churned customers lose rewards with priority below 4
    assert got[("util_low", "R4")] is False


def test_top3_order_ties_and_clamp(spark):
    feats = spark.createDataFrame([
        ("c", "Platinum", 1e6, 1.0, 100.0, 100.0, 0.0, "Low", "shopping", 1.0),
        ("none", "Bronze", 0.0, 0.0, 0.0, 0.0, 50.0, "Critical", "audio", 1.0),
    ], FEATURE_SCHEMA)
    cat = _catalog(spark).where("reward_id in ('R2', 'R5', 'R6', 'R1', 'R4')")
    top = {r["Customer_ID"]: r for r in rw.top_rewards(rw.with_candidates(feats, cat)).collect()}
    names, scores = top["c"]["top_rewards"], top["c"]["scores"]
    assert len(names) == 3 and scores == sorted(scores, reverse=True)
    assert all(0 <= s <= 100 for s in scores)
    assert names.index("Alpha") < names.index("Beta") if "Beta" in names else True
    # Bronze, no spend, utilization 0 and churn: only the shopping vouchers remain, tied -> name order
    assert top["none"]["top_rewards"] == ["Alpha", "Beta"]


def test_bank_messages_missing_column_and_default(spark):
    # Made-up bank rows: one matches retention in Recommended_Action, Business_Issue is absent.
    bank = spark.createDataFrame([(2, "c", "Use a RETENTION offer now", "msg-2", ""),
                                  (1, "c", "retention offer", "msg-1", "")],
                                 "Sheet_Row bigint, Customer_ID string, Recommended_Action string, "
                                 "Customer_Message string, Customer_Insight string")
    got = {r["action"]: r["message"] for r in rw.bank_action_messages(bank).collect()}
    assert got["retention_offer"] == "msg-1"
    assert got["premium_upgrade"] == rw.ACTION_DEFAULT_MESSAGES["premium_upgrade"]


def test_personas_exhaust_to_balanced_segment():
    base = {n: 1.0 for n in sg.PROFILE_MEANS}
    profiles = [dict(base, cluster_id=i, top_churn="Low") for i in range(8)]
    personas = sg.assign_personas(profiles, base)
    assert len(set(personas[i] for i in range(6))) == 6
    assert personas[6] == personas[7] == sg.FALLBACK_PERSONA


def test_k_selection_rule():
    metrics = [{"k": 2, "silhouette": 0.20, "interpretability": 0.7, "inertia": 10, "sizes": [50, 50]},
               {"k": 3, "silhouette": 0.19, "interpretability": 0.8, "inertia": 9, "sizes": [50, 30, 20]},
               {"k": 4, "silhouette": 0.10, "interpretability": 0.9, "inertia": 8, "sizes": [50, 20, 20, 10]}]
    assert sg.select_k(metrics) == 3
    assert sg.select_k(metrics[:1] + metrics[2:]) == 2


def test_saved_segments_place_customers_alone_as_together(spark, tmp_path):
    columns = sg.SEGMENT_FEATURES
    model = sg.SegmentModel(sg.Scaling(dict.fromkeys(columns, 1.0), dict.fromkeys(columns, 2.0), dict.fromkeys(columns, 2.0)),
                            [[-1.0] * 10, [3.0] * 10], {0: "Dormant Customer", 1: "Value Shopper"}, 0.0, 9.0)
    model.save(spark, str(tmp_path / "model"))
    loaded = sg.SegmentModel.load(spark, str(tmp_path / "model"))
    assert loaded == model
    rows = spark.createDataFrame([("low", *[0.0] * 10), ("high", *[8.0] * 10), ("gaps", *[None] * 10)],
                                 "Customer_ID string, " + ", ".join(f"{c} double" for c in columns))
    placed = {r.Customer_ID: (r.cluster_id, r.persona, r.distance) for r in loaded.place(rows).collect()}
    assert placed["low"] == (0, "Dormant Customer", 0.0) and placed["high"] == (1, "Value Shopper", 0.0)
    assert placed["gaps"][0] == 0
    alone = loaded.place(rows.where("Customer_ID = 'gaps'")).first()
    assert (alone.cluster_id, alone.persona, alone.distance) == placed["gaps"]


def test_large_catalog_and_cluster_rules_by_persona(spark):
    one = "Silver", 1.0, 0.0, 0.0, 50.0, 50.0, "Low", "shopping", 1.0
    feats = spark.createDataFrame([("lux", *one, "Luxury Lifestyle"), ("value", *one, "Value Shopper")], FEATURE_SCHEMA + ", persona string")
    catalog = spark.range(20_000).selectExpr(
        "format_string('R%05d', id) AS reward_id", "format_string('Fuel %05d', id) AS reward_name", "'Fuel Cashback' AS category",
        "'' AS description", "array('cashback') AS eligibility_tags", "5 AS business_priority", "1 AS cost_score", "0.1D AS expected_roi")
    top = {r.Customer_ID: r.top_rewards for r in rw.top_rewards(rw.with_candidates(feats, catalog)).collect()}
    # The value rule is for value personas only; equal scores go by name.
    assert top == {"lux": [], "value": ["Fuel 00000", "Fuel 00001", "Fuel 00002"]}


def test_reward_texts_in_every_form(spark):
    # Made-up export cells.
    cells = [(None, None, [], []), ("  ", "x", [], []), ("Two for One", "7", ["Two for One"], [7.0]),
             ('{"reward_name": "", "name": "B"}', "[1, \"2\", null, 3.5]", ["B"], [1.0, 3.5]), ('{"other": 1}', "[]", [], []),
             ('["A", {"reward": "C"}, null, " ", "A"]', "{}", ["A", "C", "A"], []), ("12", "[1e2]", ["12"], [100.0])]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _, _) in enumerate(cells)], "i int, names string, scores string")
    found = rows.select("i", rw.reward_names("names").alias("n"), rw.reward_score_list("scores").alias("s")).orderBy("i").collect()
    assert [(r.n, r.s) for r in found] == [(n, s) for _, _, n, s in cells]
