"""Per-customer transaction aggregates of the cleaned transactions.

The purchases of an ordinary customer are gathered in one row by a single shuffle. For customers with very many
purchases, and for stored aggregates that new purchases are merged into, each transaction row fans out into a handful of keyed facts -- the customer as a whole, its
product category, brand, store channel, calendar day and calendar month -- which are
partially aggregated map-side before the first shuffle. A customer therefore reaches the
shuffle as at most (1 + categories + brands + channels + active days + active months) rows,
no matter how many transactions it holds, so a customer owning a large share of all rows is
not concentrated in one task. The second, small aggregation gathers those facts per customer
and derives modes, distinct counts, the category entropy, the mean purchase interval and the
monthly-spend variation with array expressions.

The mean interval needs no per-customer sort: two purchases on the same calendar day are
less than a day apart, so only the step from a day's last purchase to the next active day's
first purchase contributes whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import days_between

ONLINE_CHANNELS = ("Online", "App", "Mobile App")
OFFLINE_CHANNELS = ("Offline", "In-Store")

# Fallbacks of the aggregate definitions.
NO_DATE_RECENCY = 90
SINGLE_PURCHASE_INTERVAL = 180.0
NO_GAP_INTERVAL = 30.0
UNKNOWN = "Unknown"

# Customers with more purchases than this, and than all rows by MOST_BUSY_CUSTOMERS, aren't gathered in one row.
MANY_PURCHASES = 10_000
MOST_BUSY_CUSTOMERS = 1000

RFM_COLUMNS = ("tx_recency", "tx_frequency", "tx_total_spend", "tx_aov")
REWARD_COLUMNS = ("tx_rw_earned", "tx_rw_redeemed", "tx_rw_avail", "tx_coupon_count")
ENGAGEMENT_COLUMNS = ("tx_web_visits", "tx_sess_duration", "tx_wishlist", "tx_cart_abandon",
                      "tx_email_clicks", "tx_push_clicks", "tx_app_opened")
CHANNEL_COLUMNS = ("tx_online_cnt", "tx_offline_cnt", "tx_weekend_cnt")
FAVORITE_COLUMNS = ("favorite_category", "favorite_brand", "top_merchant", "category_diversity",
                    "brand_diversity")
DIVERSITY_COLUMNS = ("spending_diversity_score",)
INTERVAL_COLUMNS = ("average_days_between_purchases",)
SEASONALITY_COLUMNS = ("seasonality_score",)
ALL_COLUMNS = (RFM_COLUMNS + REWARD_COLUMNS + ENGAGEMENT_COLUMNS + CHANNEL_COLUMNS
               + FAVORITE_COLUMNS + DIVERSITY_COLUMNS + INTERVAL_COLUMNS + SEASONALITY_COLUMNS)


def _keyed_facts(clean: DataFrame, *batch: str) -> DataFrame:
    """Stage 1: one partially aggregated row per (customer, fact kind, fact key), for each value of the
    ``batch`` columns."""
    ts = F.col("Transaction_Date")
    keys = F.array(
        F.struct(F.lit("all").alias("k"), F.lit(None).cast("string").alias("v")),
        F.struct(F.lit("cat").alias("k"), F.col("Product_Category").alias("v")),
        F.struct(F.lit("brand").alias("k"), F.col("Brand").alias("v")),
        F.struct(F.lit("chan").alias("k"), F.col("Store_Channel").alias("v")),
        F.struct(F.lit("day").alias("k"), F.date_format(ts, "yyyy-MM-dd").alias("v")),
        F.struct(F.lit("month").alias("k"), F.date_format(ts, "yyyy-MM").alias("v")),
    )
    valid_id = F.col("Customer_ID").isNotNull() & (F.col("Customer_ID") != "")
    # Only the whole-customer fact is kept for rows without a usable id: it carries the
    # latest date that fixes the reference time of recency.

    def keep(f):
        return (f["k"] == "all") | (valid_id & f["v"].isNotNull())

    rows = clean.select(
        *batch, "Customer_ID", ts.alias("ts"), F.col("Purchase_Amount").alias("amt"),
        "Reward_Points_Earned", "Reward_Points_Redeemed", "Reward_Points_Available", "Coupon_Used",
        "Website_Visits", "Session_Duration_Min", "Wishlist_Added", "Cart_Abandoned",
        "Email_Clicked", "Push_Notification_Clicked", "App_Opened", "Store_Channel",
        F.explode(F.filter(keys, keep)).alias("f"))
    is_all = F.col("f.k") == "all"

    def whole(c):
        return F.when(is_all, c)

    return rows.groupBy(*batch, "Customer_ID", F.col("f.k").alias("k"), F.col("f.v").alias("v")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("ts_min"),
        F.max("ts").alias("ts_max"),
        F.count("ts").alias("n_ts"),
        F.sum("amt").alias("amt_sum"),
        F.sum(whole(F.col("amt"))).alias("amt_sum_all"),
        F.count(whole(F.col("amt"))).alias("amt_cnt"),
        F.sum(whole(F.col("Reward_Points_Earned"))).alias("rw_earned"),
        F.sum(whole(F.col("Reward_Points_Redeemed"))).alias("rw_redeemed"),
        F.max(whole(F.col("Reward_Points_Available"))).alias("rw_avail"),
        F.count_if(is_all & (F.col("Coupon_Used") == 1)).alias("coupons"),
        F.sum(whole(F.col("Website_Visits"))).alias("web"),
        F.sum(whole(F.col("Session_Duration_Min"))).alias("sess_sum"),
        F.count(whole(F.col("Session_Duration_Min"))).alias("sess_cnt"),
        F.sum(whole(F.col("Wishlist_Added"))).alias("wish"),
        F.sum(whole(F.col("Cart_Abandoned"))).alias("cart"),
        F.count_if(is_all & (F.col("Email_Clicked") == 1)).alias("email"),
        F.count_if(is_all & (F.col("Push_Notification_Clicked") == 1)).alias("push"),
        F.sum(whole(F.col("App_Opened"))).alias("app"),
        F.count_if(is_all & F.col("Store_Channel").isin(*ONLINE_CHANNELS)).alias("online"),
        F.count_if(is_all & F.col("Store_Channel").isin(*OFFLINE_CHANNELS)).alias("offline"),
        F.count_if(is_all & (F.weekday("ts") >= 5)).alias("weekend"),
    )


def _mode_of(counts) -> F.Column:
    """Most frequent value of a gathered (neg_count, value) array; smallest value on ties."""
    return F.coalesce(F.try_element_at(F.sort_array(counts), F.lit(1))["v"], F.lit(UNKNOWN))


def _entropy_score(counts) -> F.Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc - x["nn"])
    h = F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + (
        (-x["nn"] / total) * F.log2((-x["nn"] / total) + F.lit(1e-9))))
    k = F.size(counts)
    return F.when(k >= 2, (-h) / F.log2(k.cast("double"))).otherwise(F.lit(0.0))


MERGE_SUMS = ("n", "n_ts", "amt_sum", "amt_sum_all", "amt_cnt", "rw_earned", "rw_redeemed", "coupons", "web",
              "sess_sum", "sess_cnt", "wish", "cart", "email", "push", "app", "online", "offline", "weekend")


def keyed_facts(clean: DataFrame, *batch: str) -> DataFrame:
    """Mergeable per-(customer, kind, key) facts: counts, sums, minima and maxima only."""
    return _keyed_facts(clean, *batch)


def merge_facts(facts: DataFrame) -> DataFrame:
    """Combine fact rows of the same key (e.g. stored facts plus a new batch's facts)."""
    return facts.groupBy("Customer_ID", "k", "v").agg(
        *[F.sum(c).alias(c) for c in MERGE_SUMS],
        F.min("ts_min").alias("ts_min"), F.max("ts_max").alias("ts_max"), F.max("rw_avail").alias("rw_avail"))


def transaction_aggregates(clean: DataFrame) -> DataFrame:
    """All per-customer transaction aggregates (one row per non-empty Customer_ID).

    Most customers have few purchases, which are gathered in one row. The few with very many go through facts."""
    whole = clean.agg(F.max("Transaction_Date").alias("latest"), F.count(F.lit(1)).alias("rows")).first()
    named = clean.where(F.col("Customer_ID") != "")
    most = max(MANY_PURCHASES, whole["rows"] // MOST_BUSY_CUSTOMERS)
    busy = [r[0] for r in named.groupBy("Customer_ID").count().where(F.col("count") > most).select("Customer_ID").collect()]
    if not busy:
        return _derived(_gathered_purchases(named), whole["latest"])
    is_busy = F.col("Customer_ID").isin(busy)
    return _derived(_gathered_purchases(named.where(~is_busy)), whole["latest"]).unionByName(
        aggregates_from_facts(_keyed_facts(named.where(is_busy)), whole["latest"]))


def _gathered_purchases(named: DataFrame) -> DataFrame:
    """What ``_derived`` needs of each customer, straight from the purchases."""
    ts, amount = F.col("Transaction_Date"), F.col("Purchase_Amount")
    month = F.year(ts) * 12 + F.month(ts)
    rows = named.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("tx_frequency"),
        F.max(ts).alias("last_ts"),
        F.count(ts).alias("n_dates"),
        F.sum(amount).alias("spend"),
        F.avg(amount).alias("tx_aov"),
        F.sum("Reward_Points_Earned").alias("rw_earned"),
        F.sum("Reward_Points_Redeemed").alias("rw_redeemed"),
        F.max("Reward_Points_Available").alias("tx_rw_avail"),
        F.count_if(F.col("Coupon_Used") == 1).alias("tx_coupon_count"),
        F.sum("Website_Visits").alias("web"),
        F.avg("Session_Duration_Min").alias("tx_sess_duration"),
        F.sum("Wishlist_Added").alias("wish"),
        F.sum("Cart_Abandoned").alias("cart"),
        F.count_if(F.col("Email_Clicked") == 1).alias("tx_email_clicks"),
        F.count_if(F.col("Push_Notification_Clicked") == 1).alias("tx_push_clicks"),
        F.sum("App_Opened").alias("app"),
        F.count_if(F.col("Store_Channel").isin(*ONLINE_CHANNELS)).alias("tx_online_cnt"),
        F.count_if(F.col("Store_Channel").isin(*OFFLINE_CHANNELS)).alias("tx_offline_cnt"),
        F.count_if(F.weekday(ts) >= 5).alias("tx_weekend_cnt"),
        F.collect_list(F.struct(ts.alias("ts"), month.alias("month"), amount.alias("amount"), F.col("Product_Category").alias("cat"),
                                F.col("Brand").alias("brand"), F.col("Store_Channel").alias("chan"))).alias("bought"))

    def values(name):
        return F.array_compact(F.transform("bought", lambda x: x[name]))

    def counted(c):
        return F.transform(F.array_distinct(c), lambda v: F.struct(
            (F.size(F.array_remove(c, v)) - F.size(c)).cast("long").alias("nn"), v.alias("v")))

    def spent_in(m):
        return F.aggregate("bought", F.lit(0.0), lambda total, x: total + F.when(
            x["month"] == m, F.coalesce(x["amount"], F.lit(0.0))).otherwise(F.lit(0.0)))

    kept = [c for c in rows.columns if c != "bought"]
    rows = rows.select(*kept, "bought", F.array_sort(values("ts")).alias("times"),
                       *[values(c).alias(c) for c in ("cat", "brand", "chan", "month")])
    return rows.select(*kept, *[counted(F.col(c)).alias(name) for c, name in (("cat", "cats"), ("brand", "brands"), ("chan", "chans"))],
                       F.transform("times", lambda t: F.struct(t.alias("first"), t.alias("last"))).alias("days"),
                       F.transform(F.array_distinct("month"), spent_in).alias("months"))


def latest_date(facts: DataFrame):
    return facts.where(F.col("k") == "all").agg(F.max("ts_max").alias("latest")).first()["latest"]


def aggregates_from_facts(facts: DataFrame, latest) -> DataFrame:
    """Derive the per-customer aggregates from keyed facts; ``latest`` is the latest
    transaction date of the whole history (rows without a usable id included)."""
    kind = F.col("k")

    def gather(name, value):
        return F.collect_list(F.when(kind == name, value))

    def from_all(c):
        return F.max(F.when(kind == "all", F.col(c)))

    per_customer = facts.groupBy("Customer_ID").agg(
        from_all("n").alias("tx_frequency"),
        from_all("ts_max").alias("last_ts"),
        from_all("n_ts").alias("n_dates"),
        from_all("amt_sum_all").alias("spend"),
        (from_all("amt_sum_all") / from_all("amt_cnt")).alias("tx_aov"),
        from_all("rw_earned").alias("rw_earned"),
        from_all("rw_redeemed").alias("rw_redeemed"),
        from_all("rw_avail").alias("tx_rw_avail"),
        from_all("coupons").alias("tx_coupon_count"),
        from_all("web").alias("web"),
        (from_all("sess_sum") / from_all("sess_cnt")).alias("tx_sess_duration"),
        from_all("wish").alias("wish"),
        from_all("cart").alias("cart"),
        from_all("email").alias("tx_email_clicks"),
        from_all("push").alias("tx_push_clicks"),
        from_all("app").alias("app"),
        from_all("online").alias("tx_online_cnt"),
        from_all("offline").alias("tx_offline_cnt"),
        from_all("weekend").alias("tx_weekend_cnt"),
        gather("cat", F.struct((-F.col("n")).alias("nn"), F.col("v").alias("v"))).alias("cats"),
        gather("brand", F.struct((-F.col("n")).alias("nn"), F.col("v").alias("v"))).alias("brands"),
        gather("chan", F.struct((-F.col("n")).alias("nn"), F.col("v").alias("v"))).alias("chans"),
        F.sort_array(gather("day", F.struct(F.col("ts_min").alias("first"), F.col("ts_max").alias("last")))).alias("days"),
        gather("month", F.coalesce(F.col("amt_sum"), F.lit(0.0))).alias("months"),
    )
    return _derived(per_customer, latest)


def _derived(per_customer: DataFrame, latest) -> DataFrame:
    """The aggregates from each customer's totals, counted categories, brands and channels, spend by month, and first
    and last time of purchase by day, in order."""
    # Reference time: the latest transaction date of the whole history plus one day.
    ref_ts = (F.lit(str(latest)).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")) if latest is not None \
        else F.lit(None).cast("timestamp_ntz")
    joined = per_customer.where(F.col("Customer_ID").isNotNull() & (F.col("Customer_ID") != "")) \
        .withColumn("ref_ts", ref_ts)

    days = F.col("days")
    none = F.struct(F.lit(None).cast("timestamp_ntz").alias("last"), F.lit(0).cast("long").alias("days"))
    gaps = F.aggregate(days, none, lambda acc, x: F.struct(x["last"].alias("last"), (acc["days"] + F.coalesce(
        F.extract(F.lit("DAY"), x["first"] - acc["last"]), F.lit(0))).cast("long").alias("days")), lambda acc: acc["days"])
    interval = (F.when(F.col("tx_frequency") == 1, F.lit(SINGLE_PURCHASE_INTERVAL))
                .when(F.col("n_dates") < 2, F.lit(NO_GAP_INTERVAL))
                .otherwise(gaps / (F.col("n_dates") - 1)))

    months = F.col("months")
    m = F.size(months)
    mean = F.aggregate(months, F.lit(0.0), lambda a, x: a + x) / m
    var = F.aggregate(months, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / (m - 1)
    seasonality = (F.when((F.col("tx_frequency") == 1) | (m < 2) | ~(mean > 0), F.lit(0.0))
                   .otherwise(F.sqrt(var) / mean))

    return joined.select(
        "Customer_ID",
        F.coalesce(days_between(F.col("last_ts"), F.col("ref_ts")), F.lit(NO_DATE_RECENCY))
        .cast("int").alias("tx_recency"),
        F.col("tx_frequency").cast("long").alias("tx_frequency"),
        F.coalesce(F.col("spend"), F.lit(0.0)).cast("double").alias("tx_total_spend"),
        F.col("tx_aov").cast("double").alias("tx_aov"),
        F.coalesce(F.col("rw_earned"), F.lit(0.0)).cast("double").alias("tx_rw_earned"),
        F.coalesce(F.col("rw_redeemed"), F.lit(0.0)).cast("double").alias("tx_rw_redeemed"),
        F.col("tx_rw_avail").cast("double").alias("tx_rw_avail"),
        F.col("tx_coupon_count").cast("long").alias("tx_coupon_count"),
        F.coalesce(F.col("web"), F.lit(0.0)).cast("double").alias("tx_web_visits"),
        F.col("tx_sess_duration").cast("double").alias("tx_sess_duration"),
        F.coalesce(F.col("wish"), F.lit(0)).cast("double").alias("tx_wishlist"),
        F.coalesce(F.col("cart"), F.lit(0)).cast("double").alias("tx_cart_abandon"),
        F.col("tx_email_clicks").cast("long").alias("tx_email_clicks"),
        F.col("tx_push_clicks").cast("long").alias("tx_push_clicks"),
        F.coalesce(F.col("app"), F.lit(0)).cast("double").alias("tx_app_opened"),
        F.col("tx_online_cnt").cast("long").alias("tx_online_cnt"),
        F.col("tx_offline_cnt").cast("long").alias("tx_offline_cnt"),
        F.col("tx_weekend_cnt").cast("long").alias("tx_weekend_cnt"),
        _mode_of(F.col("cats")).alias("favorite_category"),
        _mode_of(F.col("brands")).alias("favorite_brand"),
        _mode_of(F.col("chans")).alias("top_merchant"),
        F.size("cats").cast("long").alias("category_diversity"),
        F.size("brands").cast("long").alias("brand_diversity"),
        _entropy_score(F.col("cats")).cast("double").alias("spending_diversity_score"),
        interval.cast("double").alias("average_days_between_purchases"),
        seasonality.cast("double").alias("seasonality_score"),
    )


def aggregate_group(clean: DataFrame, columns) -> DataFrame:
    """A subset of the aggregates (e.g. ``RFM_COLUMNS``) keyed by Customer_ID."""
    return transaction_aggregates(clean).select("Customer_ID", *columns)


def monthly_category_spend(clean: DataFrame) -> DataFrame:
    """Spend, purchases and active customers per calendar month and product category."""
    valid_id = F.col("Customer_ID").isNotNull() & (F.col("Customer_ID") != "")
    return (clean.where(F.col("Transaction_Date").isNotNull())
            .groupBy(F.to_date(F.date_trunc("month", "Transaction_Date")).alias("month"),
                     "Product_Category")
            .agg(F.coalesce(F.sum("Purchase_Amount"), F.lit(0.0)).cast("double").alias("spend"),
                 F.count(F.lit(1)).alias("purchases"),
                 F.count_distinct(F.when(valid_id, F.col("Customer_ID"))).alias("customers")))


def _mode_sql(column: str) -> str:
    return f"""(SELECT Customer_ID, {column} AS v FROM (
    SELECT Customer_ID, {column}, row_number() OVER (
      PARTITION BY Customer_ID ORDER BY count(*) DESC, {column}) AS rn
    FROM v WHERE {column} IS NOT NULL GROUP BY Customer_ID, {column}) WHERE rn = 1)"""


# Reference SQL (DuckDB) of all per-customer aggregates over a view ``clean_transactions``;
# the purchase interval is computed the direct way, with ``lag`` over each customer's dates.
TRANSACTION_AGGREGATES_SQL = f"""
WITH ref AS (SELECT max(Transaction_Date) + INTERVAL 1 DAY AS r FROM clean_transactions),
v AS (SELECT * FROM clean_transactions WHERE Customer_ID IS NOT NULL AND Customer_ID <> ''),
base AS (
  SELECT Customer_ID,
    max(Transaction_Date) AS last_ts,
    count(*) AS tx_frequency,
    coalesce(sum(Purchase_Amount), 0) AS tx_total_spend,
    avg(Purchase_Amount) AS tx_aov,
    coalesce(sum(Reward_Points_Earned), 0) AS tx_rw_earned,
    coalesce(sum(Reward_Points_Redeemed), 0) AS tx_rw_redeemed,
    max(Reward_Points_Available) AS tx_rw_avail,
    count(*) FILTER (WHERE Coupon_Used = 1) AS tx_coupon_count,
    coalesce(sum(Website_Visits), 0) AS tx_web_visits,
    avg(Session_Duration_Min) AS tx_sess_duration,
    coalesce(sum(Wishlist_Added), 0) AS tx_wishlist,
    coalesce(sum(Cart_Abandoned), 0) AS tx_cart_abandon,
    count(*) FILTER (WHERE Email_Clicked = 1) AS tx_email_clicks,
    count(*) FILTER (WHERE Push_Notification_Clicked = 1) AS tx_push_clicks,
    coalesce(sum(App_Opened), 0) AS tx_app_opened,
    count(*) FILTER (WHERE Store_Channel IN ('Online', 'App', 'Mobile App')) AS tx_online_cnt,
    count(*) FILTER (WHERE Store_Channel IN ('Offline', 'In-Store')) AS tx_offline_cnt,
    count(*) FILTER (WHERE isodow(Transaction_Date) >= 6) AS tx_weekend_cnt,
    count(DISTINCT Product_Category) AS category_diversity,
    count(DISTINCT Brand) AS brand_diversity
  FROM v GROUP BY Customer_ID),
catc AS (SELECT Customer_ID, count(*) AS n FROM v WHERE Product_Category IS NOT NULL
         GROUP BY Customer_ID, Product_Category),
ent AS (SELECT Customer_ID, CASE WHEN count(*) >= 2
          THEN -sum(p * log2(p + 1e-9)) / log2(count(*)) ELSE 0 END AS s
        FROM (SELECT Customer_ID, n / sum(n) OVER (PARTITION BY Customer_ID) AS p FROM catc)
        GROUP BY Customer_ID),
gaps AS (SELECT Customer_ID, count(*) AS nd, sum(g) AS sg FROM (
           SELECT Customer_ID, floor((epoch_us(Transaction_Date) - epoch_us(lag(Transaction_Date)
             OVER (PARTITION BY Customer_ID ORDER BY Transaction_Date))) / 86400e6) AS g
           FROM v WHERE Transaction_Date IS NOT NULL) GROUP BY Customer_ID),
months AS (SELECT Customer_ID, stddev_samp(s) AS sd, avg(s) AS mu, count(*) AS m FROM (
             SELECT Customer_ID, coalesce(sum(Purchase_Amount), 0) AS s FROM v
             WHERE Transaction_Date IS NOT NULL
             GROUP BY Customer_ID, date_trunc('month', Transaction_Date)) GROUP BY Customer_ID)
SELECT b.Customer_ID,
  CAST(coalesce(floor((epoch_us(ref.r) - epoch_us(b.last_ts)) / 86400e6), 90) AS INTEGER) AS tx_recency,
  b.tx_frequency, b.tx_total_spend, b.tx_aov, b.tx_rw_earned, b.tx_rw_redeemed, b.tx_rw_avail,
  b.tx_coupon_count, b.tx_web_visits, b.tx_sess_duration, b.tx_wishlist, b.tx_cart_abandon,
  b.tx_email_clicks, b.tx_push_clicks, b.tx_app_opened, b.tx_online_cnt, b.tx_offline_cnt,
  b.tx_weekend_cnt,
  coalesce(fc.v, 'Unknown') AS favorite_category,
  coalesce(fb.v, 'Unknown') AS favorite_brand,
  coalesce(fm.v, 'Unknown') AS top_merchant,
  b.category_diversity, b.brand_diversity,
  coalesce(ent.s, 0) AS spending_diversity_score,
  CASE WHEN b.tx_frequency = 1 THEN 180 WHEN coalesce(gaps.nd, 0) < 2 THEN 30
       ELSE gaps.sg / (gaps.nd - 1) END AS average_days_between_purchases,
  CASE WHEN b.tx_frequency = 1 OR coalesce(months.m, 0) < 2 OR NOT (months.mu > 0) THEN 0
       ELSE months.sd / months.mu END AS seasonality_score
FROM base b CROSS JOIN ref
LEFT JOIN {_mode_sql('Product_Category')} fc USING (Customer_ID)
LEFT JOIN {_mode_sql('Brand')} fb USING (Customer_ID)
LEFT JOIN {_mode_sql('Store_Channel')} fm USING (Customer_ID)
LEFT JOIN ent USING (Customer_ID)
LEFT JOIN gaps USING (Customer_ID)
LEFT JOIN months USING (Customer_ID)
"""

MONTHLY_CATEGORY_SPEND_SQL = """
SELECT CAST(date_trunc('month', Transaction_Date) AS DATE) AS month, Product_Category,
  coalesce(sum(Purchase_Amount), 0) AS spend, count(*) AS purchases,
  count(DISTINCT CASE WHEN Customer_ID <> '' THEN Customer_ID END) AS customers
FROM clean_transactions WHERE Transaction_Date IS NOT NULL
GROUP BY 1, 2
"""
