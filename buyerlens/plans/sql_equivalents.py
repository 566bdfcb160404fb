"""DuckDB SQL that states what each job returns.

Each constant is one self-contained statement over the raw landing tables,
registered as views named ``raw_customers``, ``raw_transactions`` and
``raw_transaction_lines``. The test suite runs the Spark job and the statement
on the same data and compares the rows.
"""

from __future__ import annotations


def _date_rule(col: str) -> str:
    """The date rule in DuckDB: trimmed text starting with a valid yyyy-mm-dd."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]|$)') "
        f"THEN try_cast(substr({t}, 1, 10) AS DATE) END)"
    )


SILVER_CUSTOMERS_CTE = f"""
silver_customers AS (
  SELECT customer_id, name, email, {_date_rule('signup_date')} AS signup_date, region
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY name ASC NULLS LAST, email ASC NULLS LAST, signup_date ASC NULLS LAST, region ASC NULLS LAST
    ) AS rn
    FROM raw_customers
  ) WHERE rn = 1
)"""

SILVER_TRANSACTIONS_CTE = f"""
silver_transactions AS (
  SELECT transaction_id, customer_id, product_id, amount, {_date_rule('date')} AS transaction_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST, amount ASC NULLS LAST, date ASC NULLS LAST
    ) AS rn
    FROM raw_transactions
  ) WHERE rn = 1
)"""

GOLD_CTE = """
gold_as_of AS (SELECT max(transaction_date) AS as_of FROM silver_transactions),
rfm AS (
  SELECT customer_id, max(transaction_date) AS last_purchase_date,
         count(transaction_id) AS frequency, avg(amount::DECIMAL(38, 10))::DOUBLE AS monetary_value
  FROM silver_transactions GROUP BY customer_id
),
gold AS (
  SELECT c.customer_id, c.name, c.email, c.signup_date, c.region, r.last_purchase_date,
         coalesce(r.frequency, 0)::BIGINT AS frequency,
         coalesce(r.monetary_value, 0.0)::DOUBLE AS monetary_value,
         CAST(date_diff('day', coalesce(r.last_purchase_date, c.signup_date), g.as_of) AS INTEGER) AS recency
  FROM silver_customers c LEFT JOIN rfm r USING (customer_id), gold_as_of g
)"""

WITH_SILVER = f"WITH {SILVER_CUSTOMERS_CTE},{SILVER_TRANSACTIONS_CTE}"
WITH_GOLD = f"{WITH_SILVER},{GOLD_CTE}"

BRONZE_CUSTOMERS_SQL = "SELECT customer_id, name, email, signup_date, region FROM raw_customers"

BRONZE_TRANSACTIONS_SQL = "SELECT transaction_id, customer_id, product_id, amount, date FROM raw_transactions"

SILVER_CUSTOMERS_SQL = f"{WITH_SILVER} SELECT * FROM silver_customers"

SILVER_TRANSACTIONS_SQL = f"{WITH_SILVER} SELECT * FROM silver_transactions"

GOLD_CUSTOMER_FEATURES_SQL = f"{WITH_GOLD} SELECT * FROM gold"

GOLD_FEATURES_AS_OF_2024_06_30_SQL = f"""{WITH_GOLD}
SELECT customer_id, name, email, signup_date, region, last_purchase_date, frequency, monetary_value,
       CAST(date_diff('day', coalesce(last_purchase_date, signup_date), DATE '2024-06-30') AS INTEGER) AS recency
FROM gold"""

CONTRACT_CHECK_REPORT_SQL = """
SELECT 'customers' AS table_name, 'required_columns' AS rule, true AS passed, '' AS detail
UNION ALL SELECT 'customers', 'not_empty', (SELECT count(*) > 0 FROM raw_customers), ''
UNION ALL SELECT 'transactions', 'required_columns', true, ''
UNION ALL SELECT 'transactions', 'not_empty', (SELECT count(*) > 0 FROM raw_transactions), ''
"""

DUPLICATE_REPORT_SQL = """
SELECT 'customers' AS table_name, count(*)::BIGINT AS rows_in,
       (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS rows_out,
       (count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS removed
FROM raw_customers
UNION ALL
SELECT 'transactions', count(*)::BIGINT,
       (count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END))::BIGINT,
       (count(*) - count(DISTINCT transaction_id) - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END))::BIGINT
FROM raw_transactions
"""

VALUE_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_null,
    count(*) FILTER (WHERE signup_date IS NULL) AS signup_date_null,
    count(*) FILTER (WHERE signup_date IS NOT NULL AND {_date_rule('signup_date')} IS NULL) AS signup_date_unparsed,
    count(*) FILTER (WHERE email IS NULL) AS email_null,
    count(*) FILTER (WHERE region IS NOT NULL AND region NOT IN ('North', 'South', 'East', 'West')) AS region_not_standard,
    count(*) FILTER (WHERE segment IS NULL) AS segment_null
  FROM raw_customers
), t AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_null,
    count(*) FILTER (WHERE date IS NULL) AS date_null,
    count(*) FILTER (WHERE date IS NOT NULL AND {_date_rule('date')} IS NULL) AS date_unparsed,
    count(*) FILTER (WHERE amount IS NULL) AS amount_null,
    count(*) FILTER (WHERE amount < 0) AS amount_negative,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id_null
  FROM raw_transactions
), long AS (
  SELECT 'customers' AS table_name, rule, n AS rows_checked, rows_failed FROM c
    UNPIVOT (rows_failed FOR rule IN (customer_id_null, signup_date_null, signup_date_unparsed, email_null,
                                      region_not_standard, segment_null))
  UNION ALL
  SELECT 'transactions', rule, n, rows_failed FROM t
    UNPIVOT (rows_failed FOR rule IN (customer_id_null, date_null, date_unparsed, amount_null, amount_negative,
                                      product_id_null))
)
SELECT table_name, rule, rows_checked::BIGINT AS rows_checked, rows_failed::BIGINT AS rows_failed,
       rows_failed / rows_checked AS failed_share
FROM long
"""

DATE_PARSE_AUDIT_SQL = f"""
SELECT 'customers' AS table_name, signup_date AS raw_text, count(*)::BIGINT AS rows
FROM raw_customers WHERE signup_date IS NOT NULL AND {_date_rule('signup_date')} IS NULL GROUP BY signup_date
UNION ALL
SELECT 'transactions', date, count(*)::BIGINT
FROM raw_transactions WHERE date IS NOT NULL AND {_date_rule('date')} IS NULL GROUP BY date
"""

CONFLICTING_DUPLICATES_SQL = """
WITH c AS (
  SELECT customer_id AS id, sum(n) AS rows, count(*) AS versions
  FROM (SELECT customer_id, name, email, signup_date, region, count(*) AS n FROM raw_customers
        GROUP BY ALL) GROUP BY customer_id
), t AS (
  SELECT transaction_id AS id, sum(n) AS rows, count(*) AS versions
  FROM (SELECT transaction_id, customer_id, product_id, amount, date, count(*) AS n FROM raw_transactions
        GROUP BY ALL) GROUP BY transaction_id
)
SELECT 'customers' AS table_name, id, rows::BIGINT AS rows, versions::BIGINT AS versions FROM c WHERE versions >= 2
UNION ALL
SELECT 'transactions', id, rows::BIGINT, versions::BIGINT FROM t WHERE versions >= 2
"""

_EVENT_RE = "'^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})(\\.\\d+)?(\\+00:00|Z)?$'"

LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (
  SELECT ingested_at, regexp_replace(date, '^\\s+|\\s+$', '', 'g') AS t FROM raw_transactions
), ev AS (
  SELECT ingested_at,
    CASE WHEN regexp_matches(t, {_EVENT_RE})
           THEN try_cast(regexp_extract(t, {_EVENT_RE}, 1) || ' ' || regexp_extract(t, {_EVENT_RE}, 2)
                         || regexp_extract(t, {_EVENT_RE}, 3) AS TIMESTAMP)
         WHEN regexp_matches(t, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(try_cast(t AS DATE) AS TIMESTAMP)
    END AS event_time
  FROM e
), b AS (
  SELECT CASE
    WHEN event_time IS NULL THEN 'no_event_time'
    WHEN epoch_us(ingested_at) - epoch_us(event_time) < 0 THEN 'negative'
    WHEN epoch_us(ingested_at) - epoch_us(event_time) < 3600000000 THEN 'under_1h'
    WHEN epoch_us(ingested_at) - epoch_us(event_time) < 86400000000 THEN '1h_to_1d'
    WHEN epoch_us(ingested_at) - epoch_us(event_time) < 7 * 86400000000 THEN '1d_to_7d'
    WHEN epoch_us(ingested_at) - epoch_us(event_time) < 30 * 86400000000 THEN '7d_to_30d'
    ELSE 'over_30d' END AS lag_bucket
  FROM ev
)
SELECT lag_bucket, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM raw_transactions) AS share
FROM b GROUP BY lag_bucket
"""

ORPHAN_TRANSACTIONS_SQL = f"""{WITH_SILVER}
SELECT t.transaction_id, t.customer_id, t.transaction_date, t.amount,
       CASE WHEN t.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = t.customer_id)
"""

CUSTOMER_KEY_VARIANTS_SQL = f"""{WITH_SILVER}
SELECT t.transaction_id, t.customer_id, min(c.customer_id) AS matched_customer_id
FROM silver_transactions t
JOIN silver_customers c
  ON lower(regexp_replace(c.customer_id, '^\\s+|\\s+$', '', 'g'))
   = lower(regexp_replace(t.customer_id, '^\\s+|\\s+$', '', 'g'))
WHERE t.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers x WHERE x.customer_id = t.customer_id)
GROUP BY t.transaction_id, t.customer_id
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = f"""{WITH_GOLD}
SELECT customer_id, signup_date, region,
       CAST(date_diff('day', signup_date, (SELECT as_of FROM gold_as_of)) AS INTEGER) AS days_since_signup
FROM gold WHERE frequency = 0
"""

REFERENCE_DATES_SQL = f"""{WITH_GOLD}
SELECT (SELECT as_of FROM gold_as_of) AS gold_as_of,
       (SELECT max(last_purchase_date) FROM gold) AS forecast_date,
       CAST(date_diff('day', (SELECT max(last_purchase_date) FROM gold), (SELECT as_of FROM gold_as_of)) AS INTEGER)
         AS gap_days
"""

FIRST_PURCHASE_LATENCY_SQL = f"""{WITH_SILVER}
SELECT c.customer_id, c.signup_date, min(t.transaction_date) AS first_purchase_date,
       CAST(date_diff('day', c.signup_date, min(t.transaction_date)) AS INTEGER) AS days_to_first_purchase
FROM silver_customers c JOIN silver_transactions t USING (customer_id)
WHERE t.transaction_date IS NOT NULL
GROUP BY c.customer_id, c.signup_date
"""

_DATED = "SELECT * FROM silver_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL"

MONTHLY_REVENUE_BY_REGION_SQL = f"""{WITH_SILVER}
SELECT date_trunc('month', t.transaction_date)::DATE AS month, c.region,
       count(*)::BIGINT AS transactions, count(DISTINCT t.customer_id)::BIGINT AS buyers, sum(t.amount) AS revenue
FROM ({_DATED}) t JOIN silver_customers c USING (customer_id)
GROUP BY ALL
"""

COHORT_RETENTION_MATRIX_SQL = f"""{WITH_SILVER},
cohorts AS (
  SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month
  FROM silver_customers WHERE signup_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
act AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, date_trunc('month', t.transaction_date)::DATE) AS k,
         count(DISTINCT t.customer_id) AS active
  FROM ({_DATED}) t JOIN cohorts c USING (customer_id)
  GROUP BY ALL
)
SELECT a.cohort_month, a.k::INTEGER AS month_offset, s.cohort_size::BIGINT AS cohort_size,
       a.active::BIGINT AS active, a.active / s.cohort_size AS retention
FROM act a JOIN sizes s USING (cohort_month) WHERE a.k >= 0
"""

PURCHASE_GAP_STATS_SQL = f"""{WITH_SILVER},
d AS (SELECT DISTINCT customer_id, transaction_date FROM ({_DATED})),
g AS (
  SELECT customer_id,
         date_diff('day', lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date),
                   transaction_date) AS gap
  FROM d
)
SELECT customer_id, count(*)::BIGINT AS purchase_days, count(gap)::BIGINT AS gaps, avg(gap) AS mean_gap_days,
       min(gap)::INTEGER AS min_gap_days, max(gap)::INTEGER AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""

TOP_CUSTOMERS_PER_REGION_SQL = f"""{WITH_SILVER},
s AS (
  SELECT customer_id, sum(amount::DECIMAL(38, 10))::DOUBLE AS total_spend FROM silver_transactions
  WHERE amount IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
),
r AS (
  SELECT c.region, s.customer_id, s.total_spend,
         row_number() OVER (PARTITION BY c.region ORDER BY s.total_spend DESC, s.customer_id ASC) AS rank
  FROM s JOIN silver_customers c USING (customer_id)
)
SELECT region, rank::INTEGER AS rank, customer_id, total_spend FROM r WHERE rank <= 10
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""{WITH_SILVER},
d AS (SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month, amount FROM ({_DATED})),
f AS (SELECT customer_id, min(month) AS first_month FROM d GROUP BY customer_id)
SELECT d.month,
       count(DISTINCT d.customer_id) FILTER (WHERE d.month = f.first_month)::BIGINT AS new_buyers,
       count(DISTINCT d.customer_id) FILTER (WHERE d.month > f.first_month)::BIGINT AS returning_buyers,
       coalesce(sum(d.amount) FILTER (WHERE d.month = f.first_month), 0.0) AS new_revenue,
       coalesce(sum(d.amount) FILTER (WHERE d.month > f.first_month), 0.0) AS returning_revenue
FROM d JOIN f USING (customer_id) GROUP BY d.month
"""

ROLLING_30_DAY_SPEND_SQL = f"""{WITH_SILVER},
d AS ({_DATED})
SELECT a.transaction_id, a.customer_id, a.transaction_date, count(*)::BIGINT AS transactions_30d,
       sum(b.amount) AS spend_30d
FROM d a JOIN d b ON a.customer_id = b.customer_id
  AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 29 DAY AND a.transaction_date
GROUP BY a.transaction_id, a.customer_id, a.transaction_date
"""

PRODUCT_REVENUE_RANKING_SQL = f"""{WITH_SILVER},
p AS (
  SELECT product_id, count(*)::BIGINT AS transactions, count(DISTINCT customer_id)::BIGINT AS buyers,
         sum(amount::DECIMAL(38, 10))::DOUBLE AS revenue
  FROM silver_transactions GROUP BY product_id
)
SELECT product_id, transactions, buyers, revenue,
       dense_rank() OVER (ORDER BY revenue DESC NULLS LAST)::INTEGER AS revenue_rank
FROM p
"""

RFM_QUINTILE_SEGMENTS_SQL = f"""{WITH_GOLD},
s AS (
  SELECT customer_id, recency, frequency, monetary_value,
    CASE WHEN recency IS NOT NULL THEN 1 + floor(5 * (rank() OVER (PARTITION BY recency IS NULL ORDER BY -recency) - 1)
         / count(recency) OVER ()) END AS r_score,
    1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS f_score,
    1 + floor(5 * (rank() OVER (ORDER BY monetary_value) - 1) / count(*) OVER ()) AS m_score
  FROM gold
)
SELECT customer_id, recency, frequency, monetary_value, r_score::INTEGER AS r_score, f_score::INTEGER AS f_score,
       m_score::INTEGER AS m_score, r_score::INTEGER::VARCHAR || f_score::INTEGER::VARCHAR || m_score::INTEGER::VARCHAR AS rfm_cell
FROM s
"""

REGION_AS_OF_PURCHASE_SQL = """
WITH arrivals AS (
  SELECT transaction_id, customer_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM raw_transactions
  ) WHERE rn = 1 AND customer_id IS NOT NULL
),
snaps AS (SELECT DISTINCT customer_id, ingested_at, region FROM raw_customers),
cand AS (
  SELECT a.transaction_id, a.customer_id, s.region, s.ingested_at AS snap_at,
         row_number() OVER (PARTITION BY a.transaction_id ORDER BY s.ingested_at DESC NULLS LAST) AS rn
  FROM arrivals a LEFT JOIN snaps s ON s.customer_id = a.customer_id AND s.ingested_at <= a.ingested_at
),
now AS (
  SELECT customer_id, region AS region_now FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC) AS rn FROM snaps
  ) WHERE rn = 1
)
SELECT x.transaction_id, x.customer_id, x.region AS region_at_arrival, x.snap_at IS NOT NULL AS known_at_arrival,
       n.region_now
FROM cand x LEFT JOIN now n USING (customer_id) WHERE x.rn = 1
"""

HEAVY_HITTER_CUSTOMERS_SQL = f"""{WITH_SILVER}
SELECT customer_id, count(*)::BIGINT AS approx_transactions
FROM silver_transactions WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_transactions)
"""

CHURN_LABELS_SQL = f"""{WITH_GOLD}
SELECT customer_id, recency, (CASE WHEN recency > 90 THEN 1 ELSE 0 END)::INTEGER AS churn FROM gold
"""

CHURN_CLASS_WEIGHTS_SQL = f"""{WITH_GOLD},
n AS (
  SELECT count(*) FILTER (WHERE coalesce(recency > 90, false) = false) AS n0,
         count(*) FILTER (WHERE recency > 90) AS n1
  FROM gold
)
SELECT (n0 - floor(0.3 * n0 + 0.5))::BIGINT AS negatives, (n1 - floor(0.3 * n1 + 0.5))::BIGINT AS positives,
       CASE WHEN n1 - floor(0.3 * n1 + 0.5) > 0
            THEN (n0 - floor(0.3 * n0 + 0.5)) / (n1 - floor(0.3 * n1 + 0.5)) END AS positive_weight
FROM n
"""

_AUC_OF = """
{name} AS (
  SELECT v, sum(pos) AS pos, sum(neg) AS neg FROM (
    SELECT {col} AS v, CASE WHEN churn = 1 THEN 1 ELSE 0 END AS pos, CASE WHEN churn = 1 THEN 0 ELSE 1 END AS neg
    FROM labelled WHERE {col} IS NOT NULL
  ) GROUP BY v
),
{name}_cum AS (
  SELECT v, pos, neg, sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_upto,
         sum(neg) OVER () AS n_neg, sum(pos) OVER () AS n_pos
  FROM {name}
)"""

CHURN_AUC_BY_FEATURE_SQL = f"""{WITH_GOLD},
labelled AS (SELECT frequency, monetary_value, CASE WHEN recency > 90 THEN 1 ELSE 0 END AS churn FROM gold),
{_AUC_OF.format(name="f", col="frequency")},
{_AUC_OF.format(name="m", col="monetary_value")}
SELECT 'frequency' AS feature, max(n_pos)::BIGINT AS positives, max(n_neg)::BIGINT AS negatives,
       CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
            THEN sum(pos * ((n_neg - neg_upto) + neg / 2.0)) / (max(n_pos) * max(n_neg)) END AS auc
FROM f_cum
UNION ALL
SELECT 'monetary_value', max(n_pos)::BIGINT, max(n_neg)::BIGINT,
       CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
            THEN sum(pos * ((n_neg - neg_upto) + neg / 2.0)) / (max(n_pos) * max(n_neg)) END
FROM m_cum
"""

CHURN_RATE_BY_REGION_COHORT_SQL = f"""{WITH_GOLD},
b AS (SELECT region, year(signup_date) AS signup_year, CASE WHEN recency > 90 THEN 1 ELSE 0 END AS churn FROM gold)
SELECT (CASE GROUPING(region, signup_year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INTEGER AS level,
       region, signup_year::INTEGER AS signup_year, count(*)::BIGINT AS customers, sum(churn)::BIGINT AS churned,
       sum(churn) / count(*) AS churn_rate
FROM b GROUP BY GROUPING SETS ((region, signup_year), (region), ())
"""

LIFETIME_CTE = """
forecast AS (SELECT max(last_purchase_date) AS d FROM gold),
inputs AS (
  SELECT customer_id, frequency,
         (CASE WHEN frequency = 0 THEN 0 ELSE date_diff('day', signup_date, last_purchase_date) END)::INTEGER
           AS lifetimes_recency,
         date_diff('day', signup_date, (SELECT d FROM forecast))::INTEGER AS "T"
  FROM gold
),
lifetime AS (
  SELECT * FROM inputs
  WHERE "T" IS NOT NULL AND lifetimes_recency IS NOT NULL AND "T" >= 0 AND lifetimes_recency >= 0
)"""

LIFETIME_SUMMARY_SQL = f"{WITH_GOLD},{LIFETIME_CTE} SELECT * FROM lifetime"

INVALID_LIFETIME_COUNT_SQL = f"""{WITH_GOLD},{LIFETIME_CTE}
SELECT (SELECT count(*) FROM gold)::BIGINT AS rows_in,
       ((SELECT count(*) FROM gold) - (SELECT count(*) FROM lifetime))::BIGINT AS invalid
"""

BGNBD_LOG_LIKELIHOOD_AT_PARAMS_SQL = f"""{WITH_GOLD},{LIFETIME_CTE},
p AS (SELECT 0.243::DOUBLE AS r, 4.414::DOUBLE AS alpha, 0.793::DOUBLE AS a, 2.426::DOUBLE AS b),
t AS (
  SELECT l.frequency AS x, l.lifetimes_recency::DOUBLE AS tx, l."T"::DOUBLE AS tt, p.*,
         lgamma(r + frequency) - lgamma(r) + r * ln(alpha)
           + lgamma(a + b) + lgamma(b + frequency) - lgamma(b) - lgamma(a + b + frequency) AS a12,
         -(r + frequency) * ln(alpha + l."T") AS a3,
         CASE WHEN frequency > 0
              THEN ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + l.lifetimes_recency) END AS a4
  FROM lifetime l, p
)
SELECT count(*)::BIGINT AS customers,
       sum(a12 + CASE WHEN x > 0 THEN greatest(a3, a4) + ln(1 + exp(least(a3, a4) - greatest(a3, a4))) ELSE a3 END)
         AS log_likelihood,
       sum(a12 + CASE WHEN x > 0 THEN greatest(a3, a4) + ln(1 + exp(least(a3, a4) - greatest(a3, a4))) ELSE a3 END)
         / count(*) AS mean_log_likelihood
FROM t
"""

P_ALIVE_AT_PARAMS_SQL = f"""{WITH_GOLD},{LIFETIME_CTE}
SELECT customer_id, frequency,
       CASE WHEN frequency > 0
            THEN 1.0 / (1.0 + exp(ln(0.793) - ln(2.426 + frequency - 1)
                        + (0.243 + frequency) * (ln(4.414 + "T") - ln(4.414 + lifetimes_recency))))
            ELSE 1.0 END AS p_alive
FROM lifetime
"""

EXPECTED_SPEND_AT_PARAMS_SQL = f"""{WITH_GOLD}
SELECT customer_id, frequency, monetary_value,
       2.0 * (20.0 + frequency * monetary_value) / (2.0 * frequency + 3.0 - 1.0) AS expected_spend
FROM gold WHERE frequency > 0 AND monetary_value > 0
"""

CUSTOMER_WIDE_PROFILE_SQL = f"""{WITH_GOLD},{LIFETIME_CTE},
latest AS (
  SELECT customer_id, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC) AS rn FROM raw_customers
  ) WHERE rn = 1
)
SELECT g.customer_id, g.region, s.segment, g.signup_date, g.frequency, g.monetary_value, g.recency,
       (CASE WHEN g.recency > 90 THEN 1 ELSE 0 END)::INTEGER AS churn, l.lifetimes_recency, l."T",
       l."T" IS NOT NULL AS lifetime_valid
FROM gold g LEFT JOIN latest s USING (customer_id) LEFT JOIN lifetime l USING (customer_id)
"""

_LINES = """
lines AS (
  SELECT line_id, source, received_at, payload,
         ends_with(source, '.jsonl') AS is_json, ends_with(source, '.csv') AS is_csv,
         regexp_replace(payload, '\\s', '', 'g') = '' AS blank,
         string_split(payload, ',') AS parts,
         CASE WHEN ends_with(source, '.jsonl') AND json_valid(payload) THEN payload END AS valid_json
  FROM raw_transaction_lines
),
objects AS (
  SELECT *, CASE WHEN valid_json IS NOT NULL THEN json_type(valid_json) = 'OBJECT' ELSE false END AS is_object
  FROM lines
),
docs AS (
  SELECT *, CASE WHEN is_object THEN valid_json END AS doc FROM objects
),
typed AS (
  SELECT *,
    CASE WHEN is_json THEN is_object WHEN is_csv THEN len(parts) = 5 ELSE false END AS well_formed,
    CASE WHEN is_json THEN json_extract_string(doc, '$.transaction_id')
         WHEN is_csv THEN nullif(parts[1], '') END AS transaction_id
  FROM docs
),
classified AS (
  SELECT *,
    CASE WHEN blank THEN 'empty'
         WHEN is_csv AND payload = 'transaction_id,customer_id,date,amount,product_id' THEN NULL
         WHEN NOT well_formed THEN 'malformed'
         WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_transaction_id' END AS reason,
    NOT blank AND is_csv AND payload = 'transaction_id,customer_id,date,amount,product_id' AS is_header
  FROM typed
)"""

TRANSACTION_LINES_PARSE_SQL = f"""WITH {_LINES}
SELECT line_id, source, received_at, transaction_id,
       CASE WHEN is_json THEN json_extract_string(doc, '$.customer_id') ELSE nullif(parts[2], '') END
         AS customer_id,
       CASE WHEN is_json THEN json_extract_string(doc, '$.date') ELSE nullif(parts[3], '') END AS date,
       CASE WHEN is_json THEN try_cast(json_extract_string(doc, '$.amount') AS DOUBLE)
            ELSE try_cast(nullif(parts[4], '') AS DOUBLE) END AS amount,
       CASE WHEN is_json THEN json_extract_string(doc, '$.product_id') ELSE nullif(parts[5], '') END
         AS product_id
FROM classified WHERE reason IS NULL AND NOT is_header
"""

TRANSACTION_LINES_QUARANTINE_SQL = f"""WITH {_LINES}
SELECT line_id, source, received_at, payload, reason FROM classified WHERE reason IS NOT NULL
"""

BRONZE_APPEND_BATCHES_SQL = """
SELECT transaction_id, customer_id, product_id, amount, date,
       CAST(timezone('UTC', ingested_at) AS DATE) AS batch_date
FROM raw_transactions
"""

FIRST_ARRIVAL_CTE = f"""
first_arrival AS (
  SELECT transaction_id, customer_id, product_id, amount, {_date_rule('date')} AS transaction_date, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY ingested_at ASC, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, amount ASC NULLS LAST,
               date ASC NULLS LAST
    ) AS rn
    FROM raw_transactions
  ) WHERE rn = 1
)"""

SILVER_TRANSACTIONS_MERGE_SQL = f"WITH {FIRST_ARRIVAL_CTE} SELECT * FROM first_arrival"

LATEST_SNAPSHOT_CTE = f"""
latest AS (
  SELECT customer_id, name, email, {_date_rule('signup_date')} AS signup_date, region, segment,
         ingested_at AS updated_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY ingested_at DESC, name ASC NULLS LAST, email ASC NULLS LAST, signup_date ASC NULLS LAST,
               region ASC NULLS LAST, segment ASC NULLS LAST
    ) AS rn
    FROM raw_customers
  ) WHERE rn = 1
)"""

SILVER_CUSTOMERS_UPSERT_SQL = f"WITH {LATEST_SNAPSHOT_CTE} SELECT * FROM latest"

GOLD_INCREMENTAL_REFRESH_SQL = f"""WITH {FIRST_ARRIVAL_CTE}, {LATEST_SNAPSHOT_CTE},
as_of AS (SELECT max(transaction_date) AS d FROM first_arrival),
agg AS (
  SELECT customer_id, max(transaction_date) AS last_purchase_date, count(transaction_id) AS frequency,
         avg(amount) AS monetary_value
  FROM first_arrival GROUP BY customer_id
)
SELECT c.customer_id, c.name, c.email, c.signup_date, c.region, a.last_purchase_date,
       coalesce(a.frequency, 0)::BIGINT AS frequency, coalesce(a.monetary_value, 0.0)::DOUBLE AS monetary_value,
       CAST(date_diff('day', coalesce(a.last_purchase_date, c.signup_date), (SELECT d FROM as_of)) AS INTEGER)
         AS recency
FROM latest c LEFT JOIN agg a USING (customer_id)
"""

SILVER_TRANSACTIONS_ALL_CHANNELS_SQL = f"""WITH {_LINES},
parsed AS (
  SELECT transaction_id,
         CASE WHEN is_json THEN json_extract_string(doc, '$.customer_id') ELSE nullif(parts[2], '') END
           AS customer_id,
         CASE WHEN is_json THEN json_extract_string(doc, '$.product_id') ELSE nullif(parts[5], '') END
           AS product_id,
         CASE WHEN is_json THEN try_cast(json_extract_string(doc, '$.amount') AS DOUBLE)
              ELSE try_cast(nullif(parts[4], '') AS DOUBLE) END AS amount,
         CASE WHEN is_json THEN json_extract_string(doc, '$.date') ELSE nullif(parts[3], '') END AS date,
         'lines' AS channel, received_at AS arrived_at, line_id
  FROM classified WHERE reason IS NULL AND NOT is_header
),
both_channels AS (
  SELECT transaction_id, customer_id, product_id, amount, date, 'feed' AS channel, ingested_at AS arrived_at,
         NULL::BIGINT AS line_id
  FROM raw_transactions
  UNION ALL SELECT * FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY arrived_at, CASE WHEN channel = 'feed' THEN 0 ELSE 1 END, line_id NULLS FIRST,
                    customer_id NULLS LAST, product_id NULLS LAST, amount NULLS LAST, date NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS copies
  FROM both_channels
)
SELECT transaction_id, customer_id, product_id, amount, {_date_rule('date')} AS transaction_date, channel,
       arrived_at, copies::BIGINT AS copies
FROM ranked WHERE rn = 1
"""

# Published example BG/NBD parameters r, alpha, a, b, and the default horizon in days.
_R, _ALPHA, _A, _B, _HORIZON = 0.243, 4.414, 0.793, 2.426, 90

EXPECTED_PURCHASES_CTE = f"""
forecast_terms AS (
  SELECT customer_id, frequency, lifetimes_recency, "T",
         {_HORIZON} / ({_ALPHA} + "T" + {_HORIZON}) AS z, {_A} + {_B} + frequency - 1 AS c
  FROM lifetime
),
forecast_sized AS (
  SELECT *, least(20000, ceil(ln(1e-16) / ln(z))::INTEGER + 22) AS n FROM forecast_terms
),
forecasts AS (
  SELECT customer_id, frequency, lifetimes_recency, "T",
         CASE WHEN frequency > 0
              THEN 1.0 / (1.0 + exp(ln({_A}) - ln({_B} + frequency - 1)
                          + ({_R} + frequency) * (ln({_ALPHA} + "T") - ln({_ALPHA} + lifetimes_recency))))
              ELSE 1.0 END
         * c / ({_A} - 1)
         * (1 - pow(1 - z, {_A} - 1)
                * list_reduce(list_prepend(1.0::DOUBLE, list_transform(range(n - 1, -1, -1), lambda k: k::DOUBLE)),
                              lambda acc, k: 1 + z * ({_A} + {_B} - 1 - {_R} + k) * ({_A} - 1 + k)
                                                   / ((c + k) * (k + 1)) * acc)) AS predicted_purchases
  FROM forecast_sized
)"""

EXPECTED_PURCHASES_AT_PARAMS_SQL = f"{WITH_GOLD},{LIFETIME_CTE},{EXPECTED_PURCHASES_CTE} SELECT * FROM forecasts"

TOP_FORECAST_CUSTOMERS_SQL = f"""{WITH_GOLD},{LIFETIME_CTE},{EXPECTED_PURCHASES_CTE}
SELECT rank::INTEGER AS rank, customer_id, predicted_purchases FROM (
  SELECT customer_id, predicted_purchases,
         row_number() OVER (ORDER BY predicted_purchases DESC, customer_id ASC) AS rank
  FROM forecasts
) WHERE rank <= 5
"""

SEGMENT_TRANSITIONS_SQL = """
WITH versions AS (
  SELECT customer_id, ingested_at, min(segment) AS segment FROM raw_customers GROUP BY customer_id, ingested_at
),
steps AS (
  SELECT customer_id, lag(segment) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS from_segment,
         segment AS to_segment,
         row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at) > 1 AS has_previous
  FROM versions
)
SELECT from_segment, to_segment, count(*)::BIGINT AS changes, count(DISTINCT customer_id)::BIGINT AS customers
FROM steps WHERE has_previous AND from_segment IS DISTINCT FROM to_segment
GROUP BY from_segment, to_segment
"""

SILVER_CUSTOMERS_HISTORY_SQL = f"""
WITH snapshots AS (
  SELECT DISTINCT customer_id, ingested_at, name, email, signup_date, region, segment FROM raw_customers
), marked AS (
  SELECT *, row_number() OVER w = 1
    OR (name, email, signup_date, region, segment) IS DISTINCT FROM
       (lag(name) OVER w, lag(email) OVER w, lag(signup_date) OVER w, lag(region) OVER w, lag(segment) OVER w) AS opens
  FROM snapshots WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, email, {_date_rule('signup_date')} AS signup_date,
       region, segment, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       lead(ingested_at) OVER w IS NULL AS is_current
FROM marked WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)
"""

CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE addresses AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email
  FROM raw_customers WHERE regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM addresses a JOIN addresses b USING (email)
), reached AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM raw_customers
  UNION
  SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT customer_id, min(other) AS person_id, count(*) AS ids FROM reached GROUP BY customer_id
"""

MONTHLY_CHURN_FLOW_SQL = f"""{WITH_SILVER}, days AS (
  SELECT DISTINCT customer_id, transaction_date AS day FROM silver_transactions
  WHERE transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM silver_customers)
), gaps AS (
  SELECT day, lag(day) OVER w AS before, lead(day) OVER w AS after
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY day)
), events AS (
  SELECT day, 1 AS new, 0 AS back, 0 AS lapsed FROM gaps WHERE before IS NULL
  UNION ALL SELECT day, 0, 1, 0 FROM gaps WHERE day - before > 90
  UNION ALL SELECT day + 91, 0, 0, 1 FROM gaps
    WHERE (after IS NULL OR after - day > 90) AND day + 91 <= (SELECT max(transaction_date) FROM silver_transactions)
), active AS (
  SELECT m.month, count(DISTINCT d.customer_id) AS n
  FROM (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month FROM events) m
  JOIN days d ON d.day BETWEEN m.month - 91 AND m.month - 1 GROUP BY m.month
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, coalesce(any_value(n), 0) AS opening_active,
       CAST(sum(new) AS BIGINT) AS new_customers, CAST(sum(back) AS BIGINT) AS won_back, CAST(sum(lapsed) AS BIGINT) AS lapsed,
       sum(lapsed) / any_value(n) AS churn_rate
FROM events LEFT JOIN active ON active.month = CAST(date_trunc('month', day) AS DATE) GROUP BY 1
"""

PRODUCT_AFFINITY_SQL = f"""{WITH_SILVER}, bought AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(product_id, '^\\s+|\\s+$', '', 'g')) AS product
  FROM silver_transactions WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (SELECT product, count(*) AS n FROM bought WHERE product <> '' GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product
  WHERE a.product <> '' GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT product_a, product_b, a.n AS buyers_a, b.n AS buyers_b, buyers_both,
       buyers_both * (SELECT count(DISTINCT customer_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b
"""

TRANSACTIONS_AUDITED_PUBLISH_SQL = f"""
WITH landed AS (
  SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day, {_date_rule('date')} AS transaction_date FROM raw_transactions
),
good_days AS (
  SELECT day FROM landed GROUP BY day
  HAVING greatest(count(*) FILTER (customer_id IS NULL), count(*) FILTER (date IS NULL),
                  count(*) FILTER (date IS NOT NULL AND transaction_date IS NULL),
                  count(*) FILTER (amount IS NULL), count(*) FILTER (product_id IS NULL)) * 20 <= count(*)
)
SELECT transaction_id, customer_id, product_id, amount, transaction_date, ingested_at
FROM landed SEMI JOIN good_days USING (day)
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
"""

# Each customer's gold values after every landing day with a snapshot or a new transaction, next to those before it.
GOLD_CHANGE_FEED_SQL = f"""WITH {FIRST_ARRIVAL_CTE},
events AS (
  SELECT customer_id, CAST(timezone('UTC', ingested_at) AS DATE) AS batch_date, ingested_at,
         struct_pack(name := name, email := email, signup_date := {_date_rule('signup_date')}, region := region) AS profile,
         NULL::DATE AS bought_on, 0 AS purchases, NULL::DOUBLE AS amount
  FROM raw_customers
  UNION ALL
  SELECT customer_id, CAST(timezone('UTC', ingested_at) AS DATE), ingested_at, NULL, transaction_date, 1, amount
  FROM first_arrival WHERE customer_id IS NOT NULL
),
running AS (
  SELECT customer_id, batch_date, last_value(profile IGNORE NULLS) OVER w AS profile, max(bought_on) OVER w AS last_purchase_date,
         sum(purchases) OVER w AS frequency, coalesce(avg(amount) OVER w, 0.0) AS monetary_value,
         row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY ingested_at DESC) AS from_end
  FROM events
  WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)
),
days AS (
  SELECT *, lag(profile) OVER w AS old_profile, lag(last_purchase_date) OVER w AS old_date, lag(frequency) OVER w AS old_frequency
  FROM running WHERE from_end = 1
  WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date)
)
SELECT batch_date, customer_id, CASE WHEN old_profile IS NULL THEN 'insert' ELSE 'update' END AS change,
       profile.name AS name, profile.email AS email, profile.signup_date AS signup_date, profile.region AS region,
       last_purchase_date, frequency::BIGINT AS frequency, monetary_value
FROM days
WHERE profile IS NOT NULL AND (old_profile IS NULL OR frequency <> old_frequency OR last_purchase_date IS DISTINCT FROM old_date
  OR profile.name IS DISTINCT FROM old_profile.name OR profile.email IS DISTINCT FROM old_profile.email
  OR profile.signup_date IS DISTINCT FROM old_profile.signup_date OR profile.region IS DISTINCT FROM old_profile.region)
"""

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH versions AS (
  SELECT DISTINCT transaction_id, ingested_at, amount, date_trunc('month', {_date_rule('date')})::DATE AS month FROM raw_transactions
),
months AS (SELECT DISTINCT month, timezone('UTC', (month + INTERVAL 1 MONTH)::TIMESTAMP) AS closed FROM versions WHERE month IS NOT NULL),
latest AS (SELECT transaction_id, arg_max(struct_pack(month := month, amount := amount), ingested_at) AS v FROM versions GROUP BY ALL),
at_close AS (
  SELECT m.month AS closing, transaction_id, arg_max(struct_pack(month := v.month, amount := v.amount), ingested_at) AS v
  FROM months m JOIN versions v ON v.ingested_at < m.closed GROUP BY ALL
),
pairs AS (
  SELECT coalesce(c.closing, l.v.month) AS month, c.transaction_id IS NOT NULL AS was, l.transaction_id IS NOT NULL AS is_now,
         c.v.amount AS old, l.v.amount AS new
  FROM (SELECT * FROM at_close WHERE v.month = closing) c
  FULL JOIN (SELECT * FROM latest WHERE v.month IS NOT NULL) l ON c.transaction_id = l.transaction_id AND c.closing = l.v.month
)
SELECT month, count(*) FILTER (was) AS transactions_at_close, coalesce(sum(old) FILTER (was), 0.0) AS revenue_at_close,
       count(*) FILTER (is_now) AS transactions_now, coalesce(sum(new) FILTER (is_now), 0.0) AS revenue_now,
       count(*) FILTER (is_now AND NOT was) AS late_transactions,
       count(*) FILTER (is_now AND was AND old IS DISTINCT FROM new) AS corrected_transactions
FROM pairs GROUP BY month
"""

INACTIVE_CUSTOMER_ERASURE_SQL = f"""{WITH_GOLD}, inactive AS (SELECT customer_id FROM gold WHERE recency > 365)
SELECT r.customer_id, CASE WHEN i.customer_id IS NULL THEN name END AS name,
       CASE WHEN i.customer_id IS NULL THEN email END AS email, signup_date, region, segment, ingested_at,
       i.customer_id IS NOT NULL AS erased
FROM raw_customers r LEFT JOIN inactive i USING (customer_id)
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH affinity AS ({PRODUCT_AFFINITY_SQL}), {SILVER_CUSTOMERS_CTE}, {SILVER_TRANSACTIONS_CTE},
bought AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(product_id, '^\\s+|\\s+$', '', 'g')) AS product
  FROM silver_transactions SEMI JOIN silver_customers USING (customer_id) WHERE product_id IS NOT NULL
), likeness AS (
  SELECT product_a AS product, product_b AS candidate, buyers_both / sqrt(buyers_a::DOUBLE * buyers_b) AS s FROM affinity
  UNION ALL SELECT product_b, product_a, buyers_both / sqrt(buyers_a::DOUBLE * buyers_b) FROM affinity
), scores AS (
  SELECT customer_id, candidate AS product, round(sum(s::DECIMAL(18, 15)), 6)::DOUBLE AS score
  FROM bought JOIN likeness USING (product) GROUP BY 1, 2
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product)::INTEGER AS rank, product, score
FROM scores ANTI JOIN bought USING (customer_id, product) QUALIFY rank <= 5
"""

_LOOSE = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

PERSON_PROFILE_SQL = f"""WITH sales AS ({SILVER_TRANSACTIONS_ALL_CHANNELS_SQL}), persons AS ({CUSTOMER_IDENTITY_RESOLUTION_SQL}),
{LATEST_SNAPSHOT_CTE},
owned AS (
  SELECT s.*, coalesce((SELECT customer_id FROM latest l WHERE l.customer_id = s.customer_id),
                       (SELECT min(customer_id) FROM latest l
                        WHERE {_LOOSE.format('l.customer_id')} = {_LOOSE.format('s.customer_id')})) AS owner
  FROM sales s
), bought AS (
  SELECT person_id, max(transaction_date) AS last_purchase_date, count(*) AS frequency, avg(amount::DECIMAL(28, 10))::DOUBLE AS m
  FROM owned JOIN persons p ON p.customer_id = owner GROUP BY person_id
), profiles AS (
  SELECT *, min(signup_date) OVER (PARTITION BY person_id) AS first_signup FROM latest JOIN persons USING (customer_id)
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, customer_id) = 1
)
SELECT person_id, ids, name, email, region, segment, first_signup AS signup_date, last_purchase_date,
       coalesce(frequency, 0) AS frequency, coalesce(m, 0.0) AS monetary_value,
       date_diff('day', coalesce(last_purchase_date, first_signup), (SELECT max(transaction_date) FROM sales))::INTEGER AS recency
FROM profiles LEFT JOIN bought USING (person_id)
"""
