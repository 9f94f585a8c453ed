"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one SELECT over views named like the tables. The tests run a
job and its statement on the same small tables and compare the results; the
SQL is a second, independent statement of each rule, so a mistake in the
Spark code does not silently agree with itself.
"""

from __future__ import annotations

# Attribute columns of the census export, in table order.
ATTRIBUTES = ["age", "workclass", "education", "education_num", "marital_status",
              "occupation", "sex", "hours_per_week", "capital_gain", "capital_loss",
              "native_country", "probability"]
INCOME_COLUMNS = ["age", "workclass", "education_num", "sex", "hours_per_week",
                  "capital_gain", "native_country", "probability"]

# Java floating-point literal without the hexadecimal form (DuckDB cannot cast it).
NUMBER_RE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"


def strip(x: str) -> str:
    """SQL for x without leading and trailing characters at or below U+0020."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def number(t: str) -> str:
    """SQL for the number an already stripped text spells, else NULL."""
    return (f"CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') "
            f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END")


def unpivot(columns: list[str], table: str = "census_rows", extra: str = "") -> str:
    return "\nUNION ALL ".join(
        f"SELECT record_id, '{c}' AS col, {c} AS cell, {i} AS ord{extra} FROM {table}"
        for i, c in enumerate(columns))


def token(t: str) -> str:
    """Token side of a stripped, null-as-empty text: itself unless it is a number."""
    return f"CASE WHEN NOT regexp_full_match({t}, '{NUMBER_RE}') THEN {t} END"


TABLE_SCAN_SQL = "SELECT * FROM census_rows"

PARSED_CELLS_SQL = f"""
WITH cells AS ({unpivot(ATTRIBUTES)})
SELECT record_id, col AS "column", cell, {number(strip('cell'))} AS value FROM cells
"""

CLASSIFIED_CELLS_SQL = f"""
WITH cells AS ({unpivot(ATTRIBUTES)}),
s AS (SELECT record_id, col, coalesce({strip('cell')}, '') AS t FROM cells)
SELECT record_id, col AS "column",
       CASE WHEN {number('t')} IS NOT NULL OR regexp_full_match(t, '{NUMBER_RE}')
            THEN 'number' ELSE 'token' END AS kind,
       {number('t')} AS num, {token('t')} AS token
FROM s
"""

SELECTED_FEATURES_SQL = """
SELECT record_id, probability AS label, age, sex, capital_gain, native_country FROM census_rows
"""

_INCOME_TOKENS = f"""
tokens AS (
  SELECT {token('t')} AS token FROM (
    SELECT coalesce({strip('cell')}, '') AS t FROM ({unpivot(INCOME_COLUMNS)})))
"""

TOKEN_COUNTS_SQL = f"""
WITH {_INCOME_TOKENS}
SELECT token, count(*)::BIGINT AS cells FROM tokens WHERE token IS NOT NULL GROUP BY token
"""

TOKEN_CODES_SQL = f"""
WITH {_INCOME_TOKENS}
SELECT token, (row_number() OVER (ORDER BY token))::DOUBLE AS code
FROM (SELECT DISTINCT token FROM tokens WHERE token IS NOT NULL)
"""

HOURS_LABEL_SQL = f"""
SELECT record_id,
       CASE WHEN v IS NULL THEN NULL WHEN isnan(v) THEN 0.0 WHEN v > 40 THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT record_id, {number(strip('hours_per_week'))} AS v FROM census_rows)
"""

LABELED_VECTORS_SQL = f"""
WITH {_INCOME_TOKENS},
dict AS (SELECT token, (row_number() OVER (ORDER BY token))::DOUBLE AS code
         FROM (SELECT DISTINCT token FROM tokens WHERE token IS NOT NULL)),
numbered AS (SELECT *, row_number() OVER () AS rid FROM census_rows),
cells AS ({unpivot(INCOME_COLUMNS, table="numbered", extra=", rid")}),
enc AS (
  SELECT c.rid, c.record_id, c.ord,
         coalesce({number("coalesce(" + strip('c.cell') + ", '')")}, d.code, 0.0) AS x
  FROM cells c LEFT JOIN dict d ON d.token = coalesce({strip('c.cell')}, ''))
SELECT record_id,
       max(CASE WHEN ord = 7 THEN x END) AS label,
       list(x ORDER BY ord) FILTER (WHERE ord < 7) AS features
FROM enc GROUP BY rid, record_id
"""

ATTRIBUTE_PROFILE_SQL = f"""
WITH cells AS ({unpivot(ATTRIBUTES)}),
s AS (SELECT col, cell, coalesce({strip('cell')}, '') AS t FROM cells),
n AS (SELECT col, cell, t, {number('t')} AS v FROM s)
SELECT col AS "column", count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE cell IS NULL)::BIGINT AS nulls,
       count(v)::BIGINT AS numbers,
       count(*) FILTER (WHERE v IS NOT NULL AND (isnan(v) OR isinf(v)))::BIGINT AS non_finite,
       count(*) FILTER (WHERE cell IS NOT NULL AND v IS NULL)::BIGINT AS tokens,
       count(DISTINCT CASE WHEN cell IS NOT NULL AND v IS NULL THEN t END)::BIGINT AS distinct_tokens,
       min(v) FILTER (WHERE isfinite(v)) AS "min",
       max(v) FILTER (WHERE isfinite(v)) AS "max",
       avg(v) FILTER (WHERE isfinite(v)) AS "mean"
FROM n GROUP BY col
"""

LABEL_CLASSES_SQL = f"""
SELECT CASE WHEN v = 0 THEN '0' WHEN v = 1 THEN '1' ELSE 'invalid' END AS label_class,
       count(*)::BIGINT AS rows
FROM (SELECT {number(strip('probability'))} AS v FROM census_rows) GROUP BY 1
"""

_COLUMN_TOKENS = f"""
col_tokens AS (
  SELECT col, {token('t')} AS token FROM (
    SELECT col, coalesce({strip('cell')}, '') AS t FROM ({unpivot(ATTRIBUTES)})))
"""

TOKEN_CARDINALITY_SQL = f"""
WITH {_COLUMN_TOKENS},
names AS (SELECT DISTINCT col FROM ({unpivot(ATTRIBUTES)}))
SELECT n.col AS "column", count(DISTINCT t.token)::BIGINT AS distinct_tokens,
       count(DISTINCT t.token) > 100000 AS over_limit
FROM names n LEFT JOIN col_tokens t ON t.col = n.col AND t.token IS NOT NULL
GROUP BY n.col
"""

TOP_TOKENS_SQL = f"""
WITH {_COLUMN_TOKENS},
counts AS (SELECT col, token, count(*)::BIGINT AS cells FROM col_tokens
           WHERE token IS NOT NULL GROUP BY col, token),
ranked AS (SELECT col, token, cells,
                  row_number() OVER (PARTITION BY col ORDER BY cells DESC, token) AS r FROM counts)
SELECT col AS "column", r::INTEGER AS rank, token, cells FROM ranked WHERE r <= 5
"""


def unit_hash(seed: int | str, key: str) -> str:
    """SQL for u(seed, key): first 8 hex digits of md5('<seed>:<key>') over 2^32."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


FOLDS_SQL = f"""
SELECT record_id, floor({unit_hash(0, 'record_id')} * 5)::INTEGER AS fold FROM census_rows
"""

HOLDOUT_SQL = f"""
SELECT record_id, CASE WHEN {unit_hash(0, 'record_id')} < 0.75 THEN 'train' ELSE 'test' END AS split
FROM census_rows
"""

_DOC_COLUMNS = ("doc_id, version, updated_at, age, workclass, education, education_num, "
                "marital_status, occupation, sex, hours_per_week, capital_gain, capital_loss, "
                "native_country")

CURRENT_DOCS_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS r FROM index_docs)
SELECT {_DOC_COLUMNS} FROM latest WHERE r = 1 AND op <> 'delete'
"""

DOCS_AS_OF_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS r FROM index_docs
  WHERE updated_at <= TIMESTAMPTZ '2026-05-08 00:00:00+00')
SELECT {_DOC_COLUMNS} FROM latest WHERE r = 1 AND op <> 'delete'
"""

DAILY_TRAFFIC_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, coalesce(model_name, '(none)') AS model_name,
       count(DISTINCT request_id)::BIGINT AS requests, count(DISTINCT query_id)::BIGINT AS queries,
       count(DISTINCT doc_id)::BIGINT AS docs
FROM score_requests GROUP BY 1, 2
"""

DISTINCT_REQUESTS_SQL = """
SELECT DISTINCT request_id, query_id, query_text, doc_id, position, model_name, event_time, arrival_time
FROM score_requests
"""

LATE_REQUESTS_SQL = """
SELECT DISTINCT request_id, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM score_requests WHERE epoch_us(arrival_time) - epoch_us(event_time) > 600000000
"""

QUERY_ACTIVITY_SQL = """
SELECT query_id, count(DISTINCT request_id)::BIGINT AS requests, count(DISTINCT doc_id)::BIGINT AS docs,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM score_requests GROUP BY query_id
"""

HOURLY_REQUESTS_SQL = """
WITH w AS (
  SELECT DISTINCT request_id, coalesce(model_name, '(none)') AS model_name,
         time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         arrival_time
  FROM score_requests)
SELECT window_start, model_name, count(*)::BIGINT AS requests FROM w
WHERE arrival_time <= window_start + INTERVAL 3 HOUR
GROUP BY 1, 2
"""

_MODEL_TYPES = "('linear-regression', 'ridge-regression', 'logistic-regression', 'svm')"

_JUDGED_MODELS = f"""
raw AS (SELECT model_id, model_name, saved_at, body,
               coalesce(json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT',
                        false) AS obj
        FROM model_files),
j AS (SELECT model_id, model_name, saved_at, obj,
             CASE WHEN obj THEN body ELSE '{{}}' END AS body
      FROM raw),
p AS (
  SELECT *,
    CASE WHEN obj THEN json_extract_string(body, '$.modelName') END AS m_name,
    CASE WHEN obj THEN TRY_CAST(json_extract(body, '$.numFeatures') AS INTEGER) END AS nf,
    CASE WHEN obj THEN TRY_CAST(json_extract(body, '$.intercept') AS DOUBLE) END AS icpt,
    CASE WHEN obj THEN TRY_CAST(json_extract(body, '$.weights') AS DOUBLE[]) END AS w,
    CASE WHEN obj THEN TRY_CAST(json_extract(body, '$.categoriesMap') AS MAP(VARCHAR, DOUBLE)) END AS cm,
    CASE WHEN obj THEN json_extract_string(body, '$.modelType') END AS mtype,
    CASE WHEN obj THEN TRY_CAST(json_extract(body, '$.featureNames') AS VARCHAR[]) END AS fnames,
    CASE WHEN obj THEN TRY_CAST(json_extract(body, '$.binThreshold') AS DOUBLE) END AS bt
  FROM j),
judged AS (
  SELECT *, coalesce(obj AND m_name IS NOT NULL AND nf IS NOT NULL AND icpt IS NOT NULL
      AND isfinite(icpt) AND w IS NOT NULL
      AND len(list_filter(w, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND cm IS NOT NULL AND nf = len(w)
      AND (mtype IS NULL OR mtype IN {_MODEL_TYPES})
      AND (fnames IS NULL OR len(fnames) = nf), false) AS ok
  FROM p),
ranked AS (
  SELECT *, ok AND row_number() OVER (PARTITION BY model_name, ok
                                      ORDER BY saved_at DESC, model_id DESC) = 1 AS cur
  FROM judged)
"""

MODEL_STATUS_SQL = f"""
WITH {_JUDGED_MODELS}
SELECT model_id, model_name, saved_at, CASE WHEN ok THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN mtype END AS model_type, CASE WHEN ok THEN nf END AS num_features,
       CASE WHEN ok THEN icpt END AS intercept, CASE WHEN ok THEN w END AS weights,
       CASE WHEN ok THEN bt END AS bin_threshold, CASE WHEN ok THEN fnames END AS feature_names,
       cur AS current
FROM ranked
"""

MODEL_REGISTRY_SQL = f"""
WITH {_JUDGED_MODELS}
SELECT model_name, model_id, saved_at, mtype AS model_type, nf AS num_features FROM ranked WHERE cur
"""

MODEL_WEIGHTS_SQL = f"""
WITH {_JUDGED_MODELS},
c AS (SELECT * FROM ranked WHERE cur)
SELECT model_name, -1 AS position, '(intercept)' AS feature, icpt AS weight FROM c
UNION ALL
SELECT model_name, (i - 1)::INTEGER AS position, fnames[i] AS feature, w[i] AS weight
FROM c, generate_series(1, len(w)) AS g(i)
"""

MODEL_ENTRIES_SQL = f"""
WITH {_JUDGED_MODELS}
SELECT model_name, unnest(map_keys(cm)) AS token, unnest(map_values(cm)) AS code
FROM ranked WHERE cur
"""

MODEL_CHANGES_SQL = f"""
WITH {_JUDGED_MODELS},
v AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, model_id DESC) AS r
      FROM ranked WHERE ok),
pairs AS (SELECT n.model_name, n.w AS nw, o.w AS ow, n.fnames AS nn, o.fnames AS onames
          FROM v n JOIN v o ON n.model_name = o.model_name AND n.r = 1 AND o.r = 2)
SELECT model_name, (i - 1)::INTEGER AS position,
       coalesce(nn[i], onames[i]) AS feature, ow[i] AS old_weight, nw[i] AS new_weight,
       nw[i] - ow[i] AS delta
FROM pairs, generate_series(1, greatest(len(nw), len(ow))) AS g(i)
"""


def _doc_value(name: str) -> str:
    """SQL for the encoded value of the document column named by `name` under map cm."""
    numeric = ["age", "education_num", "hours_per_week", "capital_gain", "capital_loss"]
    text = ["workclass", "education", "marital_status", "occupation", "sex", "native_country"]
    arms = [f"WHEN '{c}' THEN coalesce(d.{c}, cm[''], 0.0)" for c in numeric]
    for c in text:
        t = f"coalesce({strip('d.' + c)}, '')"
        arms.append(f"WHEN '{c}' THEN coalesce({number(t)}, cm[{t}], 0.0)")
    return f"CASE {name} " + " ".join(arms) + " END"


_CURRENT_DOCS = """
docs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS r
                        FROM index_docs) WHERE r = 1 AND op <> 'delete')
"""

_USABLE = f"""
usable AS (SELECT * FROM ranked WHERE cur AND fnames IS NOT NULL AND mtype IS NOT NULL
           AND len(list_filter(fnames, lambda f: f NOT IN ('age', 'workclass', 'education',
               'education_num', 'marital_status', 'occupation', 'sex', 'hours_per_week',
               'capital_gain', 'capital_loss', 'native_country'))) = 0)
"""


def _margins(model_filter: str, source: str = "docs") -> str:
    return f"""
contrib AS (
  SELECT d.doc_id, m.model_name, m.mtype, m.icpt, i, m.fnames[i] AS feature,
         {_doc_value('m.fnames[i]')} AS x, m.w[i] AS wi
  FROM {source} d, (SELECT * FROM usable WHERE {model_filter}) m, generate_series(1, len(m.w)) AS g(i)),
margins AS (
  SELECT doc_id, model_name, any_value(mtype) AS mtype, any_value(icpt) + sum(wi * x) AS margin
  FROM contrib GROUP BY doc_id, model_name)
"""


def _prediction(margin: str, mtype: str) -> str:
    return (f"CASE WHEN {mtype} = 'logistic-regression' THEN "
            f"(CASE WHEN 1 / (1 + exp(-{margin})) > 0.5 THEN 1.0 ELSE 0.0 END) "
            f"WHEN {mtype} = 'svm' THEN (CASE WHEN {margin} > 0 THEN 1.0 ELSE 0.0 END) "
            f"ELSE {margin} END")


LOGISTIC_SCORES_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("model_name = 'income-lr'")}
SELECT doc_id, margin, 1 / (1 + exp(-margin)) AS probability,
       CASE WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM margins
"""

SVM_SCORES_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("model_name = 'income-svm'")}
SELECT doc_id, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM margins
"""

RIDGE_SCORES_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("model_name = 'hours-ridge'")}
SELECT doc_id, margin AS prediction FROM margins
"""

CONTRIBUTIONS_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("model_name = 'income-lr'")}
SELECT doc_id, feature, x AS value, wi * x AS contribution FROM contrib
"""

ALL_MODEL_SCORES_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("true")}
SELECT doc_id, model_name, margin, {_prediction('margin', 'mtype')} AS prediction FROM margins
"""

INCOME_VECTORS_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("model_name = 'income-lr'")}
SELECT doc_id, list(x ORDER BY i) AS features FROM contrib GROUP BY doc_id
"""

CANARY_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE},
     {_margins("model_name IN ('income-lr', 'income-lr-canary')")},
pair_scores AS (SELECT l.doc_id, l.margin AS ml, c.margin AS mc,
                {_prediction('l.margin', 'l.mtype')} AS pl, {_prediction('c.margin', 'c.mtype')} AS pc
         FROM margins l JOIN margins c ON l.doc_id = c.doc_id
         AND l.model_name = 'income-lr' AND c.model_name = 'income-lr-canary')
SELECT count(*)::BIGINT AS docs, count(*) FILTER (WHERE pl = pc)::BIGINT AS agree,
       count(*) FILTER (WHERE pl = 1.0 AND pc = 0.0)::BIGINT AS live_only,
       count(*) FILTER (WHERE pl = 0.0 AND pc = 1.0)::BIGINT AS canary_only,
       avg(abs(ml - mc)) AS mean_abs_margin_diff
FROM pair_scores
"""

_REQUESTS = f"""
reqs AS (SELECT DISTINCT request_id, query_id, doc_id, model_name, event_time, arrival_time
         FROM score_requests),
names AS (SELECT model_name, bool_or(ok) AS any_ok FROM ranked GROUP BY model_name),
classified AS (
  SELECT r.*, CASE WHEN r.model_name IS NULL THEN 'no_model_name'
                   WHEN n.model_name IS NULL THEN 'unknown_model'
                   WHEN NOT n.any_ok THEN 'rejected_model'
                   WHEN u.model_name IS NULL THEN 'unbound_model'
                   WHEN d.doc_id IS NULL THEN 'missing_doc' END AS reason
  FROM reqs r LEFT JOIN names n ON n.model_name = r.model_name
  LEFT JOIN usable u ON u.model_name = r.model_name
  LEFT JOIN docs d ON d.doc_id = r.doc_id)
"""

REQUEST_SCORES_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_REQUESTS}, {_margins("true")}
SELECT c.request_id, c.model_name, c.doc_id, m.margin, {_prediction('m.margin', 'm.mtype')} AS prediction
FROM classified c JOIN margins m ON m.doc_id = c.doc_id AND m.model_name = c.model_name
WHERE c.reason IS NULL
"""


def _doc_unseen(name: str) -> str:
    """SQL: the document column named by `name` holds a token that map cm lacks."""
    numeric = ["age", "education_num", "hours_per_week", "capital_gain", "capital_loss"]
    text = ["workclass", "education", "marital_status", "occupation", "sex", "native_country"]
    arms = [f"WHEN '{c}' THEN d.{c} IS NULL AND cm[''] IS NULL" for c in numeric]
    for c in text:
        t = f"coalesce({strip('d.' + c)}, '')"
        arms.append(f"WHEN '{c}' THEN {number(t)} IS NULL AND cm[{t}] IS NULL")
    return f"CASE {name} " + " ".join(arms) + " END"


UNSEEN_RATE_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_REQUESTS},
flags AS (
  SELECT c.request_id, c.event_time, c.model_name,
         bool_or({_doc_unseen('m.fnames[i]')}) AS unseen
  FROM classified c JOIN usable m ON m.model_name = c.model_name
       JOIN docs d ON d.doc_id = c.doc_id, generate_series(1, len(m.fnames)) AS g(i)
  WHERE c.reason IS NULL
  GROUP BY 1, 2, 3)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, model_name, count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE unseen)::BIGINT AS with_unseen,
       count(*) FILTER (WHERE unseen) / count(*) AS unseen_share
FROM flags GROUP BY 1, 2
"""

UNSCORABLE_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_REQUESTS}
SELECT request_id, model_name, doc_id, reason FROM classified WHERE reason IS NOT NULL
"""

RERANK_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_REQUESTS}, {_margins("true")},
cands AS (SELECT DISTINCT c.query_id, c.model_name, c.doc_id, m.margin
          FROM classified c JOIN margins m ON m.doc_id = c.doc_id AND m.model_name = c.model_name
          WHERE c.reason IS NULL),
ranked_c AS (SELECT *, row_number() OVER (PARTITION BY query_id, model_name
                                          ORDER BY margin DESC, doc_id) AS rank FROM cands)
SELECT query_id, model_name, rank::INTEGER AS rank, doc_id, margin FROM ranked_c WHERE rank <= 10
"""

CANARY_RERANK_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("true")},
cands AS (SELECT DISTINCT r.query_id, r.doc_id, live.margin AS live, canary.margin AS canary
          FROM score_requests r
          JOIN margins live ON live.doc_id = r.doc_id AND live.model_name = 'income-lr'
          JOIN margins canary ON canary.doc_id = r.doc_id AND canary.model_name = 'income-lr-canary'
          WHERE r.model_name = 'income-lr'),
places AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY live DESC, doc_id) AS l,
                  row_number() OVER (PARTITION BY query_id ORDER BY canary DESC, doc_id) AS c
           FROM cands)
SELECT query_id, count(*)::BIGINT AS candidates,
       count(*) FILTER (WHERE l <= 10 AND c <= 10)::BIGINT AS kept,
       max(doc_id) FILTER (WHERE l = 1) AS live_first,
       max(doc_id) FILTER (WHERE c = 1) AS canary_first
FROM places GROUP BY 1
"""

RANKED_DOCS_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS}, {_USABLE}, {_margins("model_name = 'income-lr'")},
s AS (SELECT m.doc_id, m.margin, coalesce({strip('d.native_country')}, '') AS country
      FROM margins m JOIN docs d ON d.doc_id = m.doc_id),
a AS (SELECT 'all' AS group_column, NULL::VARCHAR AS group_value,
             row_number() OVER (ORDER BY margin DESC, doc_id) AS rank, doc_id, margin FROM s),
c AS (SELECT 'native_country' AS group_column, country AS group_value,
             row_number() OVER (PARTITION BY country ORDER BY margin DESC, doc_id) AS rank,
             doc_id, margin FROM s)
SELECT group_column, group_value, rank::INTEGER AS rank, doc_id, margin FROM a WHERE rank <= 20
UNION ALL
SELECT group_column, group_value, rank::INTEGER AS rank, doc_id, margin FROM c WHERE rank <= 5
"""

DOC_CODES_SQL = f"""
WITH {_JUDGED_MODELS},
m AS (SELECT cm FROM ranked WHERE cur AND model_name = 'income-lr')
SELECT doc_id, version,
       coalesce(m.cm[coalesce({strip('workclass')}, '')], 0.0) AS workclass_code,
       coalesce(m.cm[coalesce({strip('sex')}, '')], 0.0) AS sex_code,
       coalesce(m.cm[coalesce({strip('native_country')}, '')], 0.0) AS native_country_code
FROM index_docs, m
"""

_ENCODED_LIST = ["age", "workclass", "sex", "native_country"]

CELL_LIST_SQL = f"""
WITH {_JUDGED_MODELS},
m AS (SELECT cm FROM ranked WHERE cur AND model_name = 'income-lr')
SELECT record_id, [{", ".join(
    f"coalesce({number('coalesce(' + strip(c) + ", '')")}, m.cm[coalesce({strip(c)}, '')], 0.0)"
    for c in _ENCODED_LIST)}] AS encoded
FROM census_rows, m
"""

UNSEEN_TOKENS_SQL = f"""
WITH {_JUDGED_MODELS}, {_CURRENT_DOCS},
models AS (SELECT model_name, cm, unnest(fnames) AS col FROM ranked WHERE cur AND fnames IS NOT NULL),
vals AS (
  {" UNION ALL ".join(f"SELECT doc_id, '{c}' AS col, coalesce({strip(c)}, '') AS token FROM docs"
                       for c in ["workclass", "education", "marital_status", "occupation", "sex",
                                 "native_country"])})
SELECT m.model_name, v.col AS "column", v.token, count(*)::BIGINT AS docs
FROM (SELECT DISTINCT * FROM models) m JOIN vals v ON v.col = m.col
WHERE m.cm[v.token] IS NULL
GROUP BY 1, 2, 3
"""

# Query name -> reference statement.
REFERENCE_SQL = {
    "table_scan": TABLE_SCAN_SQL,
    "parse_numeric": PARSED_CELLS_SQL,
    "classify_cells": CLASSIFIED_CELLS_SQL,
    "select_features": SELECTED_FEATURES_SQL,
    "category_counts": TOKEN_COUNTS_SQL,
    "category_dictionary": TOKEN_CODES_SQL,
    "binarize_label": HOURS_LABEL_SQL,
    "labeled_vectors": LABELED_VECTORS_SQL,
    "feature_profile": ATTRIBUTE_PROFILE_SQL,
    "label_balance": LABEL_CLASSES_SQL,
    "token_cardinality": TOKEN_CARDINALITY_SQL,
    "top_tokens_per_column": TOP_TOKENS_SQL,
    "kfold_split": FOLDS_SQL,
    "holdout_split": HOLDOUT_SQL,
    "current_docs_merge": CURRENT_DOCS_SQL,
    "docs_as_of": DOCS_AS_OF_SQL,
    "stream_docs_merge": CURRENT_DOCS_SQL,
    "request_volume_by_model_day": DAILY_TRAFFIC_SQL,
    "stream_dedupe_requests": DISTINCT_REQUESTS_SQL,
    "stream_late_requests": LATE_REQUESTS_SQL,
    "stream_query_activity": QUERY_ACTIVITY_SQL,
    "stream_request_counts_by_window": HOURLY_REQUESTS_SQL,
    "model_read": MODEL_STATUS_SQL,
    "model_registry_upsert": MODEL_REGISTRY_SQL,
    "model_weights_table": MODEL_WEIGHTS_SQL,
    "model_dictionary_table": MODEL_ENTRIES_SQL,
    "model_diff": MODEL_CHANGES_SQL,
    "score_logistic": LOGISTIC_SCORES_SQL,
    "score_svm": SVM_SCORES_SQL,
    "score_regression": RIDGE_SCORES_SQL,
    "score_contributions": CONTRIBUTIONS_SQL,
    "score_all_models": ALL_MODEL_SCORES_SQL,
    "encode_records": INCOME_VECTORS_SQL,
    "canary_comparison": CANARY_SQL,
    "score_saved_model": REQUEST_SCORES_SQL,
    "score_stream": REQUEST_SCORES_SQL,
    "unscorable_requests": UNSCORABLE_SQL,
    "unseen_token_rate_by_model_day": UNSEEN_RATE_SQL,
    "search_rerank": RERANK_SQL,
    "canary_rerank_impact": CANARY_RERANK_SQL,
    "rank_by_score": RANKED_DOCS_SQL,
    "dictionary_encode": DOC_CODES_SQL,
    "encode_array": CELL_LIST_SQL,
    "unseen_token_report": UNSEEN_TOKENS_SQL,
}
