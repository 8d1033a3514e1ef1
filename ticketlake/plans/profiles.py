"""Profile jobs: player and retailer features, labels, summaries and scaled matrices.

The ``*_SQL`` constants state the exact results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import profiles as PR
from ticketlake.operators import ranking as RK
from ticketlake.operators.scaling import fit_scaler
from ticketlake.sources.tables import location_sales, player_transactions, retailer_claims

SAMPLE_SIZE = 10_000
SAMPLE_SEED = 42


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 recency, frequency and spend features of every player."""
    return PR.player_profiles(player_transactions(spark, data_dir))


_TX_SQL = """
WITH t AS (
  SELECT *, CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amt,
         CASE WHEN isnan(ticket_price) THEN NULL ELSE ticket_price END AS price
  FROM player_transactions
)
"""

PLAYER_PROFILES_SQL = _TX_SQL + """
SELECT player_id,
  CAST(date_diff('day', MAX(calendar_date), (SELECT MAX(calendar_date) FROM t)) AS DOUBLE) AS days_since_last_txn,
  CAST(COUNT(transaction_id) AS DOUBLE) AS total_transactions,
  CAST(COUNT(DISTINCT calendar_date) AS DOUBLE) AS active_days,
  COUNT(transaction_id) / GREATEST(date_diff('day', MIN(calendar_date), MAX(calendar_date)), 1) AS txn_per_active_day,
  COALESCE(SUM(amt), 0.0) AS total_spend, AVG(amt) AS avg_spend_per_txn, MAX(amt) AS max_single_txn,
  COALESCE(STDDEV_SAMP(amt), 0.0) AS spend_std,
  COALESCE(COUNT(*) FILTER (WHERE game_sub_type = 'Scratcher') / NULLIF(COUNT(transaction_id), 0), 0.0)
    AS scratcher_ratio,
  COALESCE(COUNT(*) FILTER (WHERE game_sub_type IN ('Multi-State', 'In-State', 'Quick Draw'))
    / NULLIF(COUNT(transaction_id), 0), 0.0) AS draw_game_ratio,
  CAST(COUNT(DISTINCT game_name) AS DOUBLE) AS unique_games,
  CAST(COUNT(DISTINCT game_sub_type) AS DOUBLE) AS unique_game_types,
  AVG(price) AS avg_ticket_price, MAX(price) AS max_ticket_price
FROM t WHERE player_id IS NOT NULL GROUP BY player_id
"""


def standardize_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player profiles as 14-component z-score vectors."""
    prof = PR.player_profiles(player_transactions(spark, data_dir)).persist()
    return fit_scaler(prof, PR.PLAYER_FEATURES).transform(prof, "player_id")


def seeded_sample(df: DataFrame, key: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """At most ``n`` keys with the smallest seeded hashes: uniform, and independent of partitioning.

    The hashes are mapped to [0, 1); only keys below a cut that comfortably
    more than ``n`` keys pass reach the final top-k, so no task receives n
    rows from every partition. If fewer than ``n`` pass, all keys are ranked.
    """
    keys = df.select(key)
    total = keys.count()
    u = (F.abs(F.xxhash64(F.col(key), F.lit(seed))) % F.lit(1 << 52)) / F.lit(float(1 << 52))
    ranked = keys.withColumn("_u", u)
    if total > n:
        cut = min(1.0, (n + 10 * n**0.5 + 100) / total)
        near = ranked.where(F.col("_u") < F.lit(cut)).persist()
        if near.count() >= n:
            ranked = near
    return ranked.orderBy("_u", key).limit(n).select(key)


def seeded_player_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of at most 10,000 profiled players."""
    tx = player_transactions(spark, data_dir)
    players = tx.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    return seeded_sample(players, "player_id")


def retailer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 claim features of every retailer."""
    return PR.retailer_profiles(retailer_claims(spark, data_dir))


_CLAIMS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS amt
  FROM retailer_claims WHERE location_id IS NOT NULL
),
q AS (
  SELECT location_id, quantile_cont(amt, 0.9) AS q90, SUM(amt) AS amt_sum, COUNT(*) AS n_rows,
         quantile_cont(amt, 0.5) AS med
  FROM c GROUP BY location_id
),
top AS (
  SELECT location_id, COALESCE(SUM(amt) FILTER (WHERE amt >= q90), 0.0) AS top_sum
  FROM c JOIN q USING (location_id) GROUP BY location_id
),
conc AS (
  SELECT location_id, q90, med,
         CASE WHEN n_rows >= 2 AND amt_sum > 0 THEN top_sum / amt_sum ELSE 0.0 END AS top10_amount_ratio
  FROM q JOIN top USING (location_id)
)
"""

TOP_DECILE_CONCENTRATION_SQL = _CLAIMS_SQL + "SELECT location_id, q90, top10_amount_ratio FROM conc"

RETAILER_PROFILES_SQL = _CLAIMS_SQL + """,
span AS (
  SELECT GREATEST(date_diff('day', MIN(calendar_date), MAX(calendar_date)) / 30.0, 1.0) AS months
  FROM retailer_claims
)
SELECT location_id,
  CAST(COUNT(claim_id) AS DOUBLE) AS total_claims,
  COALESCE(SUM(amt), 0.0) AS total_claim_amount, AVG(amt) AS avg_claim_amount,
  ANY_VALUE(conc.med) AS median_claim_amount, MAX(amt) AS max_claim_amount,
  COALESCE(STDDEV_SAMP(amt), 0.0) AS claim_amount_std,
  COALESCE(COUNT(*) FILTER (WHERE amt > 1000) / NULLIF(COUNT(claim_id), 0), 0.0) AS large_claim_ratio,
  AVG(claim_hour) AS avg_claim_hour, COALESCE(STDDEV_SAMP(claim_hour), 0.0) AS claim_hour_std,
  COALESCE(COUNT(*) FILTER (WHERE claim_hour IN (22, 23, 0, 1, 2, 3, 4, 5)) / NULLIF(COUNT(claim_id), 0), 0.0)
    AS off_hours_ratio,
  AVG(days_since_draw) AS avg_days_since_draw, CAST(MIN(days_since_draw) AS DOUBLE) AS min_days_since_draw,
  COALESCE(COUNT(*) FILTER (WHERE days_since_draw = 0) / NULLIF(COUNT(claim_id), 0), 0.0) AS same_day_claim_ratio,
  COUNT(claim_id) / ANY_VALUE(span.months) AS claims_per_month,
  ANY_VALUE(conc.top10_amount_ratio) AS top10_amount_ratio
FROM c JOIN conc USING (location_id), span
GROUP BY location_id
"""


def top_decile_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each retailer's claimed money in its top tenth of claims."""
    return PR.top_decile_concentration(retailer_claims(spark, data_dir))


def retailer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit label per retailer: anomalous if any of its claims is."""
    return PR.retailer_labels(retailer_claims(spark, data_dir))


RETAILER_LABELS_SQL = """
SELECT location_id, BOOL_OR(COALESCE(is_anomalous, false)) AS is_anomalous
FROM retailer_claims WHERE location_id IS NOT NULL GROUP BY location_id
"""


def approx_retailer_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile claim per retailer, in bounded memory."""
    return PR.approx_quantiles(retailer_claims(spark, data_dir))


def approx_top_decile_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-decile concentration with an approximate 90th percentile threshold."""
    return PR.approx_top_decile_concentration(retailer_claims(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, entities and label rate of each modelling input."""
    tx = player_transactions(spark, data_dir)
    claims = retailer_claims(spark, data_dir)
    panel = location_sales(spark, data_dir)
    labels = PR.retailer_labels(claims)
    n_lab = labels.agg(F.count_if("is_anomalous").alias("n_labelled"))
    players = tx.agg(
        F.lit("player_transactions").alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("player_id").alias("n_entities"),
    )
    retail = claims.agg(
        F.lit("retailer_claims").alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("location_id").alias("n_entities"),
    )
    n_labelled = n_lab.first()["n_labelled"]
    retail = retail.select(
        "source",
        "n_rows",
        "n_entities",
        F.lit(n_labelled).cast("bigint").alias("n_labelled"),
        F.try_divide(F.lit(n_labelled).cast("double"), F.col("n_entities")).alias("label_rate"),
    )
    locs = panel.agg(
        F.lit("location_weekly_sales").alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("location_id").alias("n_entities"),
    )
    nulls = [F.lit(None).cast("bigint").alias("n_labelled"), F.lit(None).cast("double").alias("label_rate")]
    return players.select("*", *nulls).unionByName(retail).unionByName(locs.select("*", *nulls))


DATASET_SUMMARY_SQL = """
SELECT 'player_transactions' AS source, COUNT(*) AS n_rows, COUNT(DISTINCT player_id) AS n_entities,
       CAST(NULL AS BIGINT) AS n_labelled, CAST(NULL AS DOUBLE) AS label_rate FROM player_transactions
UNION ALL
SELECT 'retailer_claims', COUNT(*), COUNT(DISTINCT location_id),
       (SELECT COUNT(*) FROM ({labels}) WHERE is_anomalous),
       (SELECT COUNT(*) FROM ({labels}) WHERE is_anomalous) / COUNT(DISTINCT location_id)
FROM retailer_claims
UNION ALL
SELECT 'location_weekly_sales', COUNT(*), COUNT(DISTINCT location_id), NULL, NULL FROM location_weekly_sales
""".format(labels=RETAILER_LABELS_SQL)


def retailer_matrix(spark: SparkSession, data_dir: str):
    """Retailer profiles, their fitted scaler and the 15-component z-score vectors."""
    prof = PR.retailer_profiles(retailer_claims(spark, data_dir)).persist()
    scaler = fit_scaler(prof, PR.RETAILER_FEATURES)
    return prof, scaler, scaler.transform(prof, "location_id")


def retailer_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer profiles as standardised 15-feature vectors."""
    return retailer_matrix(spark, data_dir)[2]


def zscore_scores(matrix: DataFrame) -> DataFrame:
    """Squared distance from the mean profile, min-max normalised over the batch."""
    f = F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)
    return RK.minmax(matrix.select("location_id", f.alias("_f")), "_f").drop("_f")


def zscore_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailers ranked by the stand-in z-score anomaly score, with their labels."""
    _, _, matrix = retailer_matrix(spark, data_dir)
    labels = PR.retailer_labels(retailer_claims(spark, data_dir))
    ranked = RK.rank_and_flag(zscore_scores(matrix))
    return ranked.join(labels, "location_id", "left").select(
        "location_id", "rank", "anomaly_score", "is_flagged", F.coalesce("is_anomalous", F.lit(False)).alias("is_anomalous")
    )


def zscore_detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and precision at K of the stand-in ranking."""
    return RK.detection_metrics(zscore_anomaly_ranking(spark, data_dir))


def _standardize_sql(source_sql: str, key: str, features: list[str]) -> str:
    z = []
    for f in features:
        x = f"COALESCE({f}, 0.0)"
        sd = f"STDDEV_POP({x}) OVER ()"
        z.append(f"({x} - AVG({x}) OVER ()) / CASE WHEN {sd} > 0 THEN {sd} ELSE 1.0 END")
    return f"SELECT {key}, [{', '.join(z)}] AS features FROM ({source_sql})"


STANDARDIZE_PLAYER_PROFILES_SQL = _standardize_sql(PLAYER_PROFILES_SQL, "player_id", PR.PLAYER_FEATURES)
RETAILER_FEATURE_MATRIX_SQL = _standardize_sql(RETAILER_PROFILES_SQL, "location_id", PR.RETAILER_FEATURES)

ZSCORE_ANOMALY_RANKING_SQL = f"""
WITH m AS ({RETAILER_FEATURE_MATRIX_SQL}),
f AS (SELECT location_id, list_sum(list_transform(features, lambda x: x * x)) AS f FROM m),
s AS (SELECT location_id, (f - MIN(f) OVER ()) / (MAX(f) OVER () - MIN(f) OVER () + 1e-9) AS anomaly_score FROM f),
lab AS ({RETAILER_LABELS_SQL})
SELECT location_id, CAST(row_number() OVER (ORDER BY anomaly_score DESC, location_id) AS INTEGER) AS rank,
       anomaly_score, anomaly_score >= 0.6 AS is_flagged, COALESCE(lab.is_anomalous, false) AS is_anomalous
FROM s LEFT JOIN lab USING (location_id)
"""

ZSCORE_DETECTION_METRICS_SQL = f"""
WITH r AS ({ZSCORE_ANOMALY_RANKING_SQL}),
c AS (
  SELECT COUNT(*) FILTER (WHERE is_flagged AND is_anomalous) AS tp,
         COUNT(*) FILTER (WHERE is_flagged AND NOT is_anomalous) AS fp,
         COUNT(*) FILTER (WHERE NOT is_flagged AND is_anomalous) AS fn,
         COUNT(*) FILTER (WHERE is_flagged) AS n_flagged,
         COUNT(*) FILTER (WHERE is_anomalous) AS k
  FROM r
),
h AS (SELECT COUNT(*) FILTER (WHERE is_anomalous AND rank <= (SELECT k FROM c)) AS hits FROM r),
p AS (
  SELECT *, COALESCE(tp / NULLIF(tp + fp, 0), 0.0) AS prec, COALESCE(tp / NULLIF(tp + fn, 0), 0.0) AS rec FROM c
)
SELECT ROUND(prec, 4) AS precision, ROUND(rec, 4) AS recall,
       ROUND(COALESCE(2 * prec * rec / NULLIF(prec + rec, 0), 0.0), 4) AS f1,
       CASE WHEN k > 0 THEN ROUND(hits / k, 4) END AS precision_at_k,
       CAST(n_flagged AS BIGINT) AS n_flagged, CAST(k AS BIGINT) AS n_true_anomalies
FROM p, h
"""
