"""Reward recommendation: eligibility rules, scoring, top-3 ranking and the texts around it.

The reward catalog becomes one row that holds all rewards as an array. Spark joins that row to every
customer (broadcast where its size allows), and each customer row evaluates all rewards with array
expressions (``transform``/``filter``/``array_sort``). Eligibility, scores and the top three thus need
no shuffle and no window of the customers, and a customer's rewards never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREMIUM_TIERS = ("Gold", "Platinum")
# Tags that need a premium tier or high spend; and the spend that unlocks them.
PREMIUM_TAGS = ("premium", "travel", "hotel", "electronics", "lounge")
PREMIUM_SPEND = 300_000
DIGITAL_MIN_ONLINE = 0.4
CASHBACK_MIN_UTILIZATION = 20
POINTS_MIN_UTILIZATION = 15
CHURNED = ("high", "critical")
LOW_PRIORITY = 4
CASHBACK_PERSONAS = ("Value Shopper", "Loyal Cashback User")
DORMANT_CATEGORIES = ("audio", "electronics", "travel", "dining", "shopping")
DORMANT_TEXT_TERMS = ("shopping", "dining", "travel", "electronics")
PREMIUM_CLUSTER_MIN_PRIORITY = 8
VALUE_CLUSTER_CATEGORIES = ("Cashback", "Reward Points", "Fuel Cashback", "Dining Offers")

# Persona fit: terms looked for in the reward text, and the factor when none occurs.
PERSONA_TERMS = {
    "premium traveler": (("travel", "hotel", "lounge", "premium", "electronics", "lifestyle"), 0.55),
    "luxury lifestyle": (("travel", "hotel", "lounge", "premium", "electronics", "lifestyle"), 0.55),
    "digital explorer": (("digital", "shopping", "electronics", "dining", "cashback"), 0.6),
    "value shopper": (("cashback", "points", "voucher", "fuel", "dining"), 0.6),
    "dormant customer": (("cashback", "points", "travel", "lifestyle"), 0.5),
    "loyal cashback user": (("cashback", "points", "voucher", "fuel"), 0.6),
}
OTHER_PERSONA_FIT = 0.7
MEMBER_TERMS = ("travel", "premium", "electronics", "lounge")
PREMIUM_CLUSTER_TERMS = ("travel", "lifestyle", "premium", "electronics")
VALUE_CLUSTER_TERMS = ("cashback", "points", "voucher", "fuel")

# Score weights (they sum to 1.10, hence the final clamp to 100).
WEIGHTS = {"persona": 0.22, "category": 0.15, "utilization": 0.12, "engagement": 0.10,
           "member": 0.10, "priority": 0.12, "roi": 0.10, "loyalty": 0.09, "cluster": 0.10}

DEFAULT_PERSONA = "Unknown"
DEFAULT_CLUSTER = -1
# Personas of the premium and of the value segment, which the cluster rules are for: cluster
# numbers change from one segmentation to the next, personas do not.
PREMIUM_PERSONAS = ("Luxury Lifestyle", "Premium Traveler")
VALUE_PERSONAS = ("Value Shopper", "Loyal Cashback User")

ACTION_DEFAULT_MESSAGES = {
    "retention_offer": "We are prioritizing a tailored retention offer to protect engagement.",
    "loyalty_nudge": "We are nudging the customer with a personalized loyalty experience.",
    "premium_upgrade": "We are positioning an upgrade path aligned to spend and engagement.",
}
ACTIONS = tuple(ACTION_DEFAULT_MESSAGES)
BANK_SEARCH_COLUMNS = ("Business_Issue", "Recommended_Action", "Customer_Insight")


def catalog_row(catalog: DataFrame) -> DataFrame:
    """The whole catalog as one row: ``rewards``, ordered by reward_id, with their lower-cased text."""
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ("reward_name", "category", "description")]))
    tags = F.coalesce(F.transform("eligibility_tags", F.lower), F.array().cast("array<string>"))
    reward = F.struct("reward_id", "reward_name", "category", tags.alias("tags"),
                      F.col("business_priority").alias("priority"), F.col("expected_roi").cast("double").alias("roi"),
                      text.alias("text"))
    return catalog.agg(F.sort_array(F.collect_list(reward)).alias("rewards"))


def _has_any(text: Column, terms) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | text.contains(t)
    return out


def _tags_any(tags: Column, names) -> Column:
    return F.arrays_overlap(tags, F.array(*[F.lit(n) for n in names]))


def customer_context(features: DataFrame) -> DataFrame:
    """Metrics the rules read, with their defaults; persona and cluster when segmented."""
    cols = features.columns
    persona = F.coalesce(F.col("persona"), F.lit(DEFAULT_PERSONA)) if "persona" in cols \
        else F.lit(DEFAULT_PERSONA)
    cluster = F.coalesce(F.col("cluster_id"), F.lit(DEFAULT_CLUSTER)) if "cluster_id" in cols \
        else F.lit(DEFAULT_CLUSTER)
    loyal = F.coalesce(F.col("loyalty_score"), F.lit(50.0))
    return features.select(
        "*",
        F.struct(
            F.coalesce(F.col("Membership_Tier"), F.lit("Bronze")).alias("tier"),
            F.coalesce(F.col("total_spend"), F.lit(0.0)).alias("spend"),
            F.coalesce(F.col("online_purchase_ratio"), F.lit(0.0)).alias("online"),
            F.coalesce(F.col("reward_utilization_pct"), F.lit(0.0)).alias("util"),
            F.coalesce(F.col("customer_engagement_score"), F.lit(0.0)).alias("eng"),
            F.when(loyal == 0, F.lit(50.0)).otherwise(loyal).alias("loyal"),
            F.lower(F.coalesce(F.col("Churn_Risk"), F.lit("low"))).alias("churn"),
            F.lower(F.coalesce(F.col("favorite_category"), F.lit("General"))).alias("fav"),
            persona.alias("persona"), cluster.cast("int").alias("cluster"),
        ).alias("ctx"))


def _eligible(c: Column, r: Column) -> Column:
    """Ordered allow/deny rules; the last rule that fires decides."""
    persona = c["persona"]
    denies_premium = (_tags_any(r["tags"], PREMIUM_TAGS) & ~c["tier"].isin(*PREMIUM_TIERS)
                      & (c["spend"] < PREMIUM_SPEND))
    denies_digital = (F.array_contains(r["tags"], "digital") & (c["online"] < DIGITAL_MIN_ONLINE)
                      & (persona != "Digital Explorer"))
    denies_cashback = (F.array_contains(r["tags"], "cashback") & (c["util"] < CASHBACK_MIN_UTILIZATION)
                       & ~persona.isin(*CASHBACK_PERSONAS))
    denies_points = (F.array_contains(r["tags"], "points") & (c["util"] < POINTS_MIN_UTILIZATION)
                     & ~persona.isin(*CASHBACK_PERSONAS))
    allows_dormant = (c["fav"].isin(*DORMANT_CATEGORIES) & ~r["text"].contains(c["fav"]) & ~_has_any(r["text"], DORMANT_TEXT_TERMS)
                      & (persona == "Dormant Customer"))
    allows_premium_cluster = (c["persona"].isin(*PREMIUM_PERSONAS)) & (r["priority"] >= PREMIUM_CLUSTER_MIN_PRIORITY)
    allows_value_cluster = (c["persona"].isin(*VALUE_PERSONAS)) & r["category"].isin(*VALUE_CLUSTER_CATEGORIES)
    denies_churned = c["churn"].isin(*CHURNED) & (r["priority"] < LOW_PRIORITY)
    rules = [(denies_premium, False), (denies_digital, False), (denies_cashback, False),
             (denies_points, False), (allows_dormant, True), (allows_premium_cluster, True),
             (allows_value_cluster, True), (denies_churned, False)]
    out = F.lit(True)
    for cond, verdict in rules:
        out = F.when(cond, F.lit(verdict)).otherwise(out)
    return out


def _persona_fit(c: Column, r: Column) -> Column:
    p = F.lower(c["persona"])
    out = None
    for name, (terms, other) in PERSONA_TERMS.items():
        fit = F.when(_has_any(r["text"], terms), F.lit(1.0)).otherwise(F.lit(other))
        out = (F if out is None else out).when(p == name, fit)
    return out.otherwise(F.lit(OTHER_PERSONA_FIT))


def _score(c: Column, r: Column) -> Column:
    category = F.when(r["text"].contains(c["fav"]), F.lit(1.0)).otherwise(F.lit(0.6))
    member = F.when(c["tier"].isin(*PREMIUM_TIERS) & _has_any(r["text"], MEMBER_TERMS),
                    F.lit(1.0)).otherwise(F.lit(0.7))
    cluster = (F.when((c["persona"].isin(*PREMIUM_PERSONAS)) & _has_any(r["text"], PREMIUM_CLUSTER_TERMS), F.lit(1.0))
               .when((c["persona"].isin(*VALUE_PERSONAS)) & _has_any(r["text"], VALUE_CLUSTER_TERMS), F.lit(0.8))
               .otherwise(F.lit(0.75)))
    w = WEIGHTS
    total = (w["persona"] * _persona_fit(c, r) + w["category"] * category
             + w["utilization"] * F.least(F.lit(1.0), c["util"] / 100)
             + w["engagement"] * F.least(F.lit(1.0), c["eng"] / 100)
             + w["member"] * member
             + w["priority"] * F.least(F.lit(1.0), r["priority"] / 10.0)
             + w["roi"] * F.least(F.lit(1.0), r["roi"] / 0.2)
             + w["loyalty"] * F.least(F.lit(1.0), c["loyal"] / 100)
             + w["cluster"] * cluster)
    return F.least(F.greatest(F.round(100 * total, 2), F.lit(0.0)), F.lit(100.0))


def with_candidates(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``candidates``: every catalog reward with its eligibility and score, per customer."""
    ctx = customer_context(features).crossJoin(catalog_row(catalog))
    return ctx.withColumn("candidates", F.transform("rewards", lambda r: F.struct(
        r["reward_id"].alias("reward_id"), r["reward_name"].alias("reward_name"),
        r["category"].alias("category"), _eligible(F.col("ctx"), r).alias("eligible"),
        _score(F.col("ctx"), r).alias("score")))).drop("rewards")


def eligibility(candidates: DataFrame) -> DataFrame:
    return candidates.select("Customer_ID", F.explode("candidates").alias("r")).select(
        "Customer_ID", "r.reward_id", "r.eligible")


def scores(candidates: DataFrame) -> DataFrame:
    return (candidates.select("Customer_ID", F.explode(
        F.filter("candidates", lambda r: r["eligible"])).alias("r"))
        .select("Customer_ID", "r.reward_id", "r.reward_name", "r.score"))


def ranked(candidates: DataFrame, k: int = 3) -> Column:
    """The customer's best k eligible rewards: score descending, then name ascending."""
    eligible = F.filter("candidates", lambda r: r["eligible"])
    keyed = F.transform(eligible, lambda r: F.struct((-r["score"]).alias("neg"),
                                                     r["reward_name"].alias("reward_name"),
                                                     r["score"].alias("score"),
                                                     r["category"].alias("category")))
    return F.slice(F.sort_array(keyed), 1, k)


def top_rewards(candidates: DataFrame, k: int = 3) -> DataFrame:
    """Customer_ID, top_rewards (names), scores (same order), plus the ranking context."""
    return candidates.select(
        "*", ranked(candidates, k).alias("__top")).select(
        "*", F.transform("__top", lambda x: x["reward_name"]).alias("top_rewards"),
        F.transform("__top", lambda x: x["score"]).alias("scores")).drop("__top")


def next_best_action(df: DataFrame) -> Column:
    churn = F.lower(F.coalesce(F.col("Churn_Risk"), F.lit("")))
    health = F.lower(F.coalesce(F.col("Customer_Health"), F.lit("")))
    return (F.when(churn.contains("high") | health.contains("critical"), F.lit("retention_offer"))
            .when(churn.contains("medium") | health.contains("needs"), F.lit("loyalty_nudge"))
            .otherwise(F.lit("premium_upgrade")))


def bank_action_messages(bank: DataFrame) -> DataFrame:
    """Per action, the bank message of the first matching row (column order, then Sheet_Row),
    or the default sentence when nothing matches. Missing search columns are skipped."""
    spark = bank.sparkSession
    search = [(i, c) for i, c in enumerate(BANK_SEARCH_COLUMNS) if c in bank.columns]
    actions = spark.createDataFrame(
        [(a, ACTION_DEFAULT_MESSAGES[a], i) for i, a in enumerate(ACTIONS)],
        "action string, default_message string, pos int")
    if search:
        probes = F.array(*[F.struct(F.lit(a).alias("action"), F.lit(a.replace("_", " ")).alias("phrase"),
                                    F.lit(rank).alias("col_rank"), F.lower(F.col(c)).alias("text"))
                           for a in ACTIONS for rank, c in search])
        hits = (bank.select("Sheet_Row", "Customer_Message", F.explode(probes).alias("p"))
                .where(F.col("p.text").contains(F.col("p.phrase")))
                .groupBy(F.col("p.action").alias("action"))
                .agg(F.min_by("Customer_Message", F.struct("p.col_rank", "Sheet_Row")).alias("message"),
                     F.count(F.lit(1)).alias("hits")))
        out = actions.join(F.broadcast(hits), "action", "left")
        message = F.when(F.col("hits") > 0, F.coalesce(F.col("message"), F.lit(""))).otherwise(
            F.col("default_message"))
    else:
        out, message = actions, F.col("default_message")
    return out.select("action", message.alias("message"), "pos")


def reward_texts(persona: Column, favorite: Column, reward: Column, churn: Column) -> list[Column]:
    """Reason, business benefit and customer benefit sentences of one recommended reward."""
    reason = F.concat(persona, F.lit(" customers respond well to "), F.lower(reward),
                      F.lit(" because the offer is aligned to their "), F.lower(favorite),
                      F.lit(" preference and reward behavior."))
    business = F.when(churn.isin(*CHURNED), F.lit(
        "Protects retention by strengthening engagement and reducing churn exposure.")).otherwise(
        F.lit("Improves loyalty performance and encourages repeat purchases."))
    customer = F.concat(F.lit("Helps the customer receive more value from their purchases through "),
                        F.lower(reward), F.lit("."))
    return [reason.alias("reason"), business.alias("business_benefit"), customer.alias("customer_benefit")]


def business_insight(persona: Column, cluster: Column, names: Column, churn: Column,
                     monetary: Column) -> list[Column]:
    """Five insight sentences from persona, cluster, churn, spend and the top reward names."""
    n = F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(F.lit("value-based offers"))
    s = F.format_number(monetary, 0)
    return [
        F.concat(persona, F.lit(" customers in cluster "), cluster.cast("string"),
                 F.lit(" show a strong fit for "), n,
                 F.lit(" based on spend, engagement, and reward behavior.")).alias("customer_insight"),
        F.concat(F.lit("Use "), n, F.lit(" to lift conversion and deepen loyalty for this segment."))
        .alias("business_opportunity"),
        F.concat(F.lit("Pair "), n, F.lit(" with targeted nudges to sustain activity for "), churn,
                 F.lit(" churn risk customers.")).alias("retention_strategy"),
        F.concat(F.lit("Prioritize premium or lifestyle rewards when spend exceeds "), s,
                 F.lit(" and engagement is strong.")).alias("upsell_opportunity"),
        F.lit("Moderate uplift in engagement and repeat purchase intent with a clear ROI path.")
        .alias("expected_impact"),
    ]


def _trimmed(value: str) -> str:
    """SQL for a text without white space at its ends; SQL's own trim takes spaces only."""
    return rf"btrim({value}, ' \t\r\n')"


def _name_in(value: str) -> str:
    """SQL for the reward name in a JSON object: the first of its name fields that isn't empty."""
    fields = ", ".join(f"nullif({_trimmed(f"try_variant_get({value}, '$.{f}', 'string')")}, '')" for f in ("reward_name", "name", "reward"))
    return f"coalesce({fields})"


def reward_names(column: str) -> Column:
    """Reward names in a text that holds a JSON list, a JSON object or a plain name."""
    text = _trimmed(column)
    json, item = f"try_parse_json({text})", _trimmed("try_variant_get(x, '$', 'string')")
    return F.expr(f"""
        CASE WHEN coalesce({text}, '') = '' THEN CAST(array() AS array<string>)
             WHEN schema_of_variant({json}) LIKE 'ARRAY%' THEN filter(transform(
                 try_variant_get({json}, '$', 'array<variant>'),
                 x -> CASE WHEN schema_of_variant(x) LIKE 'OBJECT%' THEN {_name_in('x')}
                           ELSE nullif({item}, '') END), x -> x IS NOT NULL)
             WHEN schema_of_variant({json}) LIKE 'OBJECT%' THEN array_compact(array({_name_in(json)}))
             ELSE array(coalesce(try_variant_get({json}, '$', 'string'), {text})) END""")


def reward_score_list(column: str) -> Column:
    """The numbers in a text that holds a JSON list or one number; others are skipped."""
    json = f"try_parse_json({_trimmed(column)})"
    number = "CASE WHEN schema_of_variant(x) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' THEN try_variant_get(x, '$', 'double') END"
    return F.expr(f"""coalesce(filter(transform(
        CASE WHEN schema_of_variant({json}) LIKE 'ARRAY%' THEN try_variant_get({json}, '$', 'array<variant>')
             ELSE array({json}) END, x -> {number}), x -> x IS NOT NULL), CAST(array() AS array<double>))""")


# Reference SQL (DuckDB) of the number of catalog rewards per category.
REWARDS_PER_CATEGORY_SQL = """
SELECT category, count(*) AS rewards FROM reward_catalog GROUP BY category ORDER BY rewards DESC, category
"""
