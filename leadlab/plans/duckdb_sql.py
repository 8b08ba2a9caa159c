"""DuckDB statements that state what each job returns, used to test the jobs.

Each constant ``<JOB>_SQL`` is one statement over views named after the
source tables (``process_audit``, ``process_state``, ``marketing_sales``,
``campaigns``) and returns the same columns as the job of that name. They are
written independently of the Spark code, with DuckDB's own JSON functions,
so agreement between the two is evidence that both follow the definitions.
Shared parts (the payload checks, the lead table, the clean delivered file)
are common table expressions composed below.
"""

from __future__ import annotations

from leadlab import config


def _list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


FORM_DENY_LIST = _list(config.FORM_DENY)
AUDIT_DENY = set(config.AUDIT_DENY)
AUDIT_COLUMNS = [
    "audit_id", "uuid_", "companyId", "userId", "userName", "createDate", "modifiedDate", "state_id",
    "spPEProcessId", "spPEProcessStageId", "statusTypeId", "status", "type_", "action", "doneBy", "nodeId",
    "groupId", "userIdSupervisor", "userIdAgent", "spPEClosedStageId", "storageId", "field1", "field2",
    "field3", "field4", "field5", "data1", "data2",
]
SEED = config.DEFAULT_SEED
WS = r"[ \t\n\r\f\v]"


def decoded_cte(source: str, name: str = "decoded") -> str:
    """CTEs ending in ``name``: the rows of ``source`` with ``reason`` (null when
    valid), ``fsid`` and ``step1`` (a list of {id, value} structs)."""
    return f"""
{name}_p0 AS (
  SELECT s.*, CASE WHEN json_valid(s.data1) THEN json_type(s.data1) END AS _t0 FROM {source} s
),
{name}_p1 AS (
  SELECT *,
    CASE WHEN _t0 = 'OBJECT' THEN json_type(data1, '$.formStorageId') END AS _fsid_t,
    CASE WHEN _t0 = 'OBJECT' THEN json_extract_string(data1, '$.formStorageId') END AS _fsid_s,
    CASE WHEN _t0 = 'OBJECT' THEN json_type(data1, '$.content') END AS _content_t,
    CASE WHEN _t0 = 'OBJECT' THEN json_extract_string(data1, '$.content') END AS _content
  FROM {name}_p0
),
{name}_p2 AS (
  SELECT *,
    CASE WHEN _fsid_t IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND regexp_full_match(trim(_fsid_s), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(_fsid_s) AS BIGINT) END AS _fsid,
    CASE WHEN _content_t = 'VARCHAR' AND json_valid(_content) THEN json_type(_content) END AS _c_t
  FROM {name}_p1
),
{name}_p3 AS (
  SELECT *, CASE WHEN _c_t = 'OBJECT' THEN json_type(_content, '$.step1') END AS _s_t FROM {name}_p2
),
{name}_p4 AS (
  SELECT *, CASE WHEN _s_t = 'ARRAY' THEN json_extract(_content, '$.step1[*]') END AS _elems FROM {name}_p3
),
{name}_p5 AS (
  SELECT *,
    list_transform(_elems, lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.id') END) AS _ids,
    list_transform(_elems, lambda x: {{'id': CASE WHEN json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.id') END,
                                  'value': CASE WHEN json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.value') END}}) AS _pairs
  FROM {name}_p4
),
{name} AS (
  SELECT *,
    CASE WHEN data1 IS NULL THEN 'null'
         WHEN _t0 IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN _fsid IS NULL OR _content_t IS DISTINCT FROM 'VARCHAR' OR _c_t IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
         WHEN _s_t IS DISTINCT FROM 'ARRAY' OR coalesce(list_bool_or(list_transform(_ids, lambda i: i IS NULL)), false) THEN 'no_step1'
         WHEN len(list_distinct(_ids)) < len(_ids) THEN 'repeated_id'
    END AS reason,
    _fsid AS fsid,
    _pairs AS step1
  FROM {name}_p5
)"""


def _value(field: str, steps: str = "step1") -> str:
    return f"list_extract(list_filter({steps}, lambda x: x.id = '{field}'), 1).value"


def _map(steps: str) -> str:
    return f"MAP(list_transform({steps}, lambda x: x.id), list_transform({steps}, lambda x: x.value))"


def extract_cte(form_id: str = config.LEAD_FORM_ID, name: str = "extract") -> str:
    return f"""
{name} AS (
  SELECT a.* FROM process_audit a
  WHERE a.field2 = '{form_id}'
    AND a.state_id IN (SELECT state_id FROM process_state WHERE createDate >= TIMESTAMP '{config.STATE_SINCE}')
)"""


LEADS_CTE = f"""
{extract_cte()},
{decoded_cte("extract", "dx")},
valid AS (
  SELECT audit_id, state_id, storageId, createDate, modifiedDate, step1,
         {_value(config.EMAIL_FIELD)} AS email, {_value(config.CAMPAIGN_FIELD)} AS utm_campaign_8
  FROM dx WHERE reason IS NULL
),
codes AS (
  SELECT email, (dense_rank() OVER (ORDER BY email) - 1)::BIGINT AS code
  FROM (SELECT DISTINCT email FROM valid WHERE email IS NOT NULL)
),
leads AS (
  SELECT v.audit_id, v.state_id, v.storageId, v.createDate, v.modifiedDate, v.utm_campaign_8,
         {_map(f"list_filter(v.step1, lambda x: x.id NOT IN ({FORM_DENY_LIST}, '{config.CAMPAIGN_FIELD}'))")} AS fields,
         coalesce(c.code, -1)::BIGINT AS VisitorId
  FROM valid v LEFT JOIN codes c ON v.email = c.email
)"""


def _uniform(salt: str, key: str) -> str:
    return f"(('0x' || substr(md5('{SEED}:{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / CAST(4294967296 AS DOUBLE))"


def _sample_flag(salt: str, source: str, eligible: str = "TRUE", n: int = 0) -> str:
    """CTE body: ``audit_id`` and ``hit`` for min(n, eligible rows) rows of ``source``."""
    return f"""
  SELECT audit_id, coalesce(_rn <= {n}, FALSE) AS hit FROM (
    SELECT audit_id, CASE WHEN {eligible} THEN row_number() OVER (
             PARTITION BY ({eligible}) ORDER BY {_uniform(salt, 'audit_id')}, audit_id) END AS _rn
    FROM {source})"""


_JUNK = _list(config.JUNK_CAMPAIGNS)
_ELIGIBLE = f"(utm_campaign_8 IS NULL OR utm_campaign_8 NOT IN ({_JUNK}))"
_BLACKOUT_KEEP = (f"(createDate < TIMESTAMP '{config.BLACKOUT[0]}' OR createDate > TIMESTAMP '{config.BLACKOUT[1]}')")


def _date_text(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN TRY_CAST({t} AS TIMESTAMP) "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}') "
            f"THEN TRY_CAST({t} || ':00' AS TIMESTAMP) END")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def _blank_null(col: str) -> str:
    return f"CASE WHEN NOT regexp_full_match({col}, '{WS}*') THEN {col} END"


_OBJ = "(json_valid(data1) AND json_type(data1) = 'OBJECT')"


def _packed(field: str) -> str:
    return f"CASE WHEN {_OBJ} THEN json_extract_string(data1, '$.\"{field}\"') END"


def _packed_int(field: str) -> str:
    s = _packed(field)
    return f"CASE WHEN regexp_full_match(trim({s}), '[+-]?[0-9]+') THEN TRY_CAST(trim({s}) AS BIGINT) END"


_TEXT = config.PACKED_FIELDS

EXPANDED_CTE = f"""
expanded AS (
  SELECT audit_id, state_id, createDate, modifiedDate, storageId, data1, {_OBJ} AS _is_object,
         {", ".join(f"{_packed(f)} AS {f}" for f in _TEXT)},
         {_packed_int("VisitorId")} AS VisitorId, {_packed_int("storageId")} AS packed_storageId
  FROM marketing_sales
)"""

CLEAN_CTE = f"""
{EXPANDED_CTE},
clean AS (
  SELECT DISTINCT audit_id, state_id, {_date_text("createDate")} AS createDate,
         {_date_text("modifiedDate")} AS modifiedDate, storageId,
         CASE WHEN VisitorId NOT IN (-1, 0) THEN VisitorId END AS VisitorId,
         {", ".join(f"{_blank_null(_strip(f) if f == config.CAMPAIGN_FIELD else f)} AS {f}" for f in _TEXT)}
  FROM expanded WHERE _is_object
)"""

_TOP2 = """needles AS (
  SELECT utm_campaign_8 AS n FROM campaigns WHERE amount_spent IS NOT NULL AND utm_campaign_8 IS NOT NULL
  ORDER BY amount_spent DESC, utm_campaign_8 ASC LIMIT 2
)"""

SPEND_CTE = f"""
spend AS (
  SELECT utm_campaign_8, min(start_date) AS start_date, sum(amount_spent) AS amount_spent,
         CASE WHEN min(start_date) < TIMESTAMP '{config.COHORT_CUTOFF}' THEN 'early'
              WHEN min(start_date) >= TIMESTAMP '{config.COHORT_CUTOFF}' THEN 'late' END AS cohort
  FROM (SELECT {_strip("utm_campaign_8")} AS utm_campaign_8, {_date_text("start_date")} AS start_date, amount_spent
        FROM campaigns)
  GROUP BY utm_campaign_8
),
lead_counts AS (
  SELECT utm_campaign_8, count(*) AS leads FROM clean WHERE utm_campaign_8 IS NOT NULL GROUP BY utm_campaign_8
),
per_campaign AS (
  SELECT s.utm_campaign_8, s.start_date, s.cohort, s.amount_spent, coalesce(l.leads, 0)::BIGINT AS leads,
         CASE WHEN coalesce(l.leads, 0) > 0 THEN s.amount_spent / l.leads END AS cost_per_lead
  FROM spend s LEFT JOIN lead_counts l ON s.utm_campaign_8 = l.utm_campaign_8
)"""

_ROLLUP_CTE = f"""
rollup AS (
  SELECT utm_campaign_8, min(createDate) AS start_date, count(VisitorId)::BIGINT AS lead_count,
         CASE WHEN min(createDate) < TIMESTAMP '{config.COHORT_CUTOFF}' THEN 'early'
              WHEN min(createDate) >= TIMESTAMP '{config.COHORT_CUTOFF}' THEN 'late' END AS cohort
  FROM leads WHERE utm_campaign_8 IS NOT NULL AND utm_campaign_8 NOT IN ({_JUNK})
  GROUP BY utm_campaign_8
)"""

_RATE = (f"CASE cohort WHEN 'early' THEN CAST({config.COHORT_RATES['early']} AS DOUBLE) "
         f"WHEN 'late' THEN CAST({config.COHORT_RATES['late']} AS DOUBLE) END")
_SPENT = (f"lead_count * {_RATE} * ({1 - config.SPEND_JITTER} + {2 * config.SPEND_JITTER} * "
          f"{_uniform('spend', 'utm_campaign_8')})")

# ---------------------------------------------------------------------------
# Audit jobs
# ---------------------------------------------------------------------------

EXTRACT_FORM_LEADS_SQL = f"WITH {extract_cte()} SELECT * FROM extract"

SEARCH_AUDIT_PAYLOADS_SQL = f"""
WITH {_TOP2}
SELECT a.* FROM process_audit a
WHERE EXISTS (SELECT 1 FROM needles WHERE contains(lower(a.data1), lower(n)))
  AND a.state_id IN (SELECT state_id FROM process_state
                     WHERE createDate BETWEEN TIMESTAMP '{config.SEARCH_WINDOW[0]}' AND TIMESTAMP '{config.SEARCH_WINDOW[1]}')
"""

INDEXED_PAYLOAD_SEARCH_SQL = SEARCH_AUDIT_PAYLOADS_SQL

PAYLOAD_CONTAINS_ANY_SQL = f"""
WITH {_TOP2}
SELECT a.audit_id, a.field2, list_sort(list(DISTINCT n)) AS matched
FROM process_audit a JOIN needles ON contains(lower(a.data1), lower(n))
GROUP BY a.audit_id, a.field2
"""

AUDIT_ROWS_IN_STATE_WINDOW_SQL = f"""
SELECT a.audit_id, a.state_id, a.field2, s.createDate AS state_created
FROM process_audit a JOIN process_state s ON a.state_id = s.state_id
WHERE s.createDate BETWEEN TIMESTAMP '{config.SEARCH_WINDOW[0]}' AND TIMESTAMP '{config.SEARCH_WINDOW[1]}'
"""

AUDIT_ROWS_OF_RECENT_STATES_SQL = f"""
SELECT a.audit_id, a.state_id, a.field2, a.createDate, s.createDate AS state_created
FROM process_audit a JOIN process_state s ON a.state_id = s.state_id
WHERE s.createDate >= TIMESTAMP '{config.STATE_SINCE}'
"""

FILTER_FORM_ID_SQL = f"""
SELECT audit_id, field2, state_id, createDate, storageId FROM process_audit WHERE field2 = '{config.LEAD_FORM_ID}'
"""

DROP_DENIED_AUDIT_COLUMNS_SQL = (
    "SELECT " + ", ".join(c for c in AUDIT_COLUMNS if c not in AUDIT_DENY) + " FROM process_audit"
)

ORPHAN_AUDIT_ROWS_SQL = """
SELECT audit_id, state_id, field2, CASE WHEN state_id IS NULL THEN 'null_state' ELSE 'no_state' END AS reason
FROM process_audit a
WHERE state_id IS NULL OR NOT EXISTS (SELECT 1 FROM process_state s WHERE s.state_id = a.state_id)
"""

REPEATED_SUBMISSIONS_SQL = """
SELECT storageId, count(*) AS audit_rows, min(audit_id) AS first_audit_id, max(audit_id) AS last_audit_id,
       min(createDate) AS first_create, max(createDate) AS last_create, count(DISTINCT data1) AS distinct_payloads
FROM process_audit WHERE storageId IS NOT NULL GROUP BY storageId HAVING count(*) >= 2
"""

PAYLOAD_ERROR_QUARANTINE_SQL = f"""
WITH {decoded_cte("process_audit")}
SELECT audit_id, field2, reason FROM decoded WHERE reason IS NOT NULL
"""

DECODE_PAYLOAD_ENVELOPE_SQL = f"""
WITH {decoded_cte("process_audit")}
SELECT audit_id, CASE WHEN reason IS NULL THEN fsid END AS form_storage_id,
       CASE WHEN reason IS NULL THEN step1 END AS step1, reason IS NULL AS valid
FROM decoded
"""

UNPACK_FORM_FIELDS_SQL = f"""
WITH {decoded_cte("process_audit")}
SELECT audit_id, fsid AS storageId, {_map("step1")} AS fields, list_sort(list_transform(step1, lambda x: x.id)) AS field_ids
FROM decoded WHERE reason IS NULL
"""

DROP_DENIED_FORM_FIELDS_SQL = f"""
WITH {decoded_cte("process_audit")}
SELECT audit_id, {_map(f"list_filter(step1, lambda x: x.id NOT IN ({FORM_DENY_LIST}))")} AS fields
FROM decoded WHERE reason IS NULL
"""

FORM_FIELD_INVENTORY_SQL = f"""
WITH {decoded_cte("process_audit")},
pairs AS (SELECT field2, unnest(step1, recursive := true) FROM decoded WHERE reason IS NULL)
SELECT field2, id AS field_id, count(*) AS submissions,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '') AS non_empty,
       count(DISTINCT value) AS distinct_values
FROM pairs GROUP BY field2, id
"""

PII_LEAK_SCAN_SQL = f"""
WITH {decoded_cte("process_audit")},
pairs AS (SELECT unnest(step1, recursive := true) FROM decoded WHERE reason IS NULL),
flags AS (
  SELECT id,
    coalesce(regexp_matches(lower(trim(value)), '[a-z0-9._%+\\-]+@[a-z0-9._%+\\-]+\\.[a-z]{{2,}}'), false) AS e,
    coalesce(regexp_full_match(value, '[0-9 +\\-()]+')
             AND length(regexp_replace(value, '[^0-9]', '', 'g')) >= 7, false) AS p
  FROM pairs
)
SELECT id AS field_id, count(*) FILTER (WHERE e) AS email_like, count(*) FILTER (WHERE p) AS phone_like,
       id IN ({FORM_DENY_LIST}) AS denied
FROM flags GROUP BY id HAVING count(*) FILTER (WHERE e) > 0 OR count(*) FILTER (WHERE p) > 0
"""

JOIN_BACK_PAYLOAD_SQL = f"""
WITH {extract_cte()}, {decoded_cte("extract", "dx")}
SELECT l.audit_id, r.audit_id AS payload_audit_id, l.storageId, {_map("r.step1")} AS fields
FROM dx l LEFT JOIN (SELECT * FROM dx WHERE reason IS NULL) r ON l.storageId = r.fsid
"""

UNION_FORM_EXTRACTS_SQL = f"""
WITH {extract_cte("1413", "e1")}, {decoded_cte("e1", "d1")},
     {extract_cte("1402", "e2")}, {decoded_cte("e2", "d2")}
SELECT audit_id, field2, {_value("programme_interest_3")} AS programme_interest_3, NULL::VARCHAR AS feedback_score_1
FROM d1 WHERE reason IS NULL
UNION ALL
SELECT audit_id, field2, NULL::VARCHAR AS programme_interest_3, {_value("feedback_score_1")} AS feedback_score_1
FROM d2 WHERE reason IS NULL
"""

# ---------------------------------------------------------------------------
# Lead-table jobs
# ---------------------------------------------------------------------------

BUILD_LEAD_TABLE_SQL = f"""
WITH {LEADS_CTE}
SELECT audit_id, state_id, storageId, createDate, modifiedDate, utm_campaign_8, fields, VisitorId FROM leads
"""

PSEUDONYMIZE_VISITORS_SQL = f"WITH {LEADS_CTE} SELECT audit_id, VisitorId FROM leads"

STABLE_VISITOR_CODES_SQL = f"""
WITH {LEADS_CTE},
stable AS (
  SELECT email, row_number() OVER (ORDER BY month, email) - 1 AS code
  FROM (SELECT email, min(date_trunc('month', createDate)) AS month FROM valid WHERE email IS NOT NULL GROUP BY email)
)
SELECT v.audit_id, coalesce(s.code, -1)::BIGINT AS VisitorId FROM valid v LEFT JOIN stable s ON v.email = s.email
"""

CAMPAIGN_ROLLUP_SQL = f"WITH {LEADS_CTE}, {_ROLLUP_CTE} SELECT * FROM rollup"

CAMPAIGN_SPENDING_SQL = f"""
WITH {LEADS_CTE}, {_ROLLUP_CTE}
SELECT utm_campaign_8, start_date, {_SPENT} AS amount_spent FROM rollup
"""

COHORT_RATE_FIT_SQL = f"""
WITH {LEADS_CTE}, {_ROLLUP_CTE},
spent AS (SELECT cohort, lead_count, {_SPENT} AS amount_spent FROM rollup)
SELECT cohort, count(*) AS campaigns,
       sum(amount_spent * lead_count)
         / CAST(sum(lead_count * lead_count) AS DOUBLE) AS rate
FROM spent GROUP BY cohort
"""

CAMPAIGN_FIRST_SEEN_SQL = f"""
WITH {LEADS_CTE}
SELECT utm_campaign_8, min(createDate) AS first_seen FROM leads WHERE utm_campaign_8 IS NOT NULL GROUP BY 1
"""

CAMPAIGN_LEAD_COUNTS_SQL = f"""
WITH {LEADS_CTE}
SELECT utm_campaign_8, count(VisitorId) AS lead_count FROM leads WHERE utm_campaign_8 IS NOT NULL GROUP BY 1
"""

CAMPAIGN_COHORT_SPLIT_SQL = f"""
WITH {LEADS_CTE}
SELECT utm_campaign_8, min(createDate) AS first_lead,
       CASE WHEN min(createDate) < TIMESTAMP '{config.COHORT_CUTOFF}' THEN 'early'
            WHEN min(createDate) >= TIMESTAMP '{config.COHORT_CUTOFF}' THEN 'late' END AS cohort
FROM leads GROUP BY utm_campaign_8
"""

KEEP_NON_JUNK_LEADS_SQL = f"WITH {LEADS_CTE} SELECT audit_id, utm_campaign_8 FROM leads WHERE {_ELIGIBLE}"

BLACKOUT_LEADS_SQL = f"WITH {LEADS_CTE} SELECT audit_id, createDate FROM leads WHERE {_BLACKOUT_KEEP}"

SAMPLE_LEADS_EXACT_SQL = f"""
WITH {LEADS_CTE}, flags AS ({_sample_flag("sample", "leads", "TRUE", config.SUFFIX_ROWS)})
SELECT audit_id FROM flags WHERE hit
"""

INJECT_VISITOR_SENTINEL_SQL = f"""
WITH {LEADS_CTE}, flags AS ({_sample_flag("sentinel", "leads", "TRUE", config.SENTINEL_ROWS)})
SELECT l.audit_id, CASE WHEN f.hit THEN {config.SENTINEL_VISITOR} ELSE l.VisitorId END::BIGINT AS VisitorId, f.hit
FROM leads l JOIN flags f USING (audit_id)
"""

INJECT_CAMPAIGN_SUFFIX_SQL = f"""
WITH {LEADS_CTE}, flags AS ({_sample_flag("suffix", "leads", _ELIGIBLE, config.SUFFIX_ROWS)})
SELECT l.audit_id, CASE WHEN f.hit THEN l.utm_campaign_8 || '{config.SUFFIX}' ELSE l.utm_campaign_8 END AS utm_campaign_8,
       f.hit
FROM leads l JOIN flags f USING (audit_id)
"""

INJECT_BLANK_DATES_SQL = f"""
WITH {LEADS_CTE}, flags AS ({_sample_flag("blank_dates", "leads", "TRUE", config.BLANK_DATE_ROWS)})
SELECT l.audit_id, CASE WHEN NOT f.hit THEN l.createDate END AS createDate,
       CASE WHEN NOT f.hit THEN l.modifiedDate END AS modifiedDate, f.hit
FROM leads l JOIN flags f USING (audit_id)
"""

CORRUPT_LEADS_SQL = f"""
WITH {LEADS_CTE},
kept AS (SELECT * FROM leads WHERE {_BLACKOUT_KEEP}),
s1 AS ({_sample_flag("sentinel", "kept", "TRUE", config.SENTINEL_ROWS)}),
s2 AS ({_sample_flag("suffix", "kept", _ELIGIBLE, config.SUFFIX_ROWS)}),
s3 AS ({_sample_flag("blank_dates", "kept", "TRUE", config.BLANK_DATE_ROWS)})
SELECT k.audit_id, k.state_id, k.storageId,
       CASE WHEN NOT s3.hit THEN k.createDate END AS createDate,
       CASE WHEN NOT s3.hit THEN k.modifiedDate END AS modifiedDate,
       CASE WHEN s2.hit THEN k.utm_campaign_8 || '{config.SUFFIX}' ELSE k.utm_campaign_8 END AS utm_campaign_8,
       k.fields,
       CASE WHEN s1.hit THEN {config.SENTINEL_VISITOR} ELSE k.VisitorId END::BIGINT AS VisitorId
FROM kept k JOIN s1 USING (audit_id) JOIN s2 USING (audit_id) JOIN s3 USING (audit_id)
"""

# ---------------------------------------------------------------------------
# Delivered-file jobs
# ---------------------------------------------------------------------------

LOAD_DELIVERED_LEADS_SQL = f"SELECT * FROM marketing_sales WHERE {_OBJ}"

EXPAND_PACKED_LEADS_SQL = f"""
WITH {EXPANDED_CTE}
SELECT audit_id, createDate, modifiedDate, {", ".join(_TEXT)}, VisitorId, packed_storageId FROM expanded
"""

NORMALIZE_MISSING_VALUES_SQL = f"""
WITH {EXPANDED_CTE}
SELECT audit_id, {_blank_null("createDate")} AS createDate, {_blank_null("modifiedDate")} AS modifiedDate,
       {", ".join(f"{_blank_null(f)} AS {f}" for f in _TEXT)},
       CASE WHEN VisitorId NOT IN (-1, 0) THEN VisitorId END AS VisitorId, packed_storageId
FROM expanded
"""

DEDUPLICATE_LEADS_SQL = "SELECT DISTINCT * FROM marketing_sales"

PARSE_LEAD_DATES_SQL = f"""
SELECT audit_id, {_date_text("createDate")} AS createDate, {_date_text("modifiedDate")} AS modifiedDate
FROM marketing_sales
"""

PARSE_CAMPAIGN_DATES_SQL = f"""
SELECT utm_campaign_8, {_date_text("start_date")} AS start_date, amount_spent FROM campaigns
"""

CLEAN_CAMPAIGN_KEYS_SQL = f"""
WITH {EXPANDED_CTE}
SELECT audit_id, utm_campaign_8 AS raw_campaign, {_strip("utm_campaign_8")} AS utm_campaign_8 FROM expanded
"""

FIND_DATE_GAPS_SQL = f"""
WITH days AS (
  SELECT DISTINCT CAST({_date_text("createDate")} AS DATE) AS day FROM marketing_sales
),
runs AS (SELECT lag(day) OVER (ORDER BY day) AS prev, day FROM days WHERE day IS NOT NULL)
SELECT prev + 1 AS gap_start, day - 1 AS gap_end, (day - prev - 1)::BIGINT AS days
FROM runs WHERE day - prev > 1
"""

CLEAN_MARKETING_SALES_SQL = f"""
WITH {CLEAN_CTE}
SELECT audit_id, state_id, createDate, modifiedDate, storageId, VisitorId, {", ".join(_TEXT)} FROM clean
"""

_PROFILE_COLS = ["createDate", "modifiedDate", "VisitorId", *_TEXT]
MISSING_VALUE_PROFILE_SQL = f"""
WITH {EXPANDED_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       {"0::BIGINT" if c == "VisitorId" else f"count(*) FILTER (WHERE regexp_full_match({c}, '{WS}*'))"} AS blanks,
       {"count(*) FILTER (WHERE VisitorId IN (-1, 0))" if c == "VisitorId" else "0::BIGINT"} AS sentinels
FROM expanded""" for c in _PROFILE_COLS)

_ORGANIC = _list(config.ORGANIC_LABELS)

LEAD_SUMMARY_BY_MONTH_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(date_trunc('month', createDate) AS DATE) AS month,
       CASE WHEN utm_campaign_8 IS NULL OR utm_campaign_8 IN ({_ORGANIC}) THEN 'organic' ELSE 'campaign' END AS origin,
       count(*) AS leads, count(DISTINCT VisitorId) AS visitors, count(*) FILTER (WHERE VisitorId IS NULL) AS missing_visitor
FROM clean GROUP BY 1, 2
"""

CAMPAIGN_COST_EFFECTIVENESS_SQL = f"""
WITH {CLEAN_CTE}, {SPEND_CTE}
SELECT utm_campaign_8, start_date, cohort, amount_spent, leads, cost_per_lead,
       CASE WHEN cost_per_lead IS NOT NULL THEN rank() OVER (ORDER BY cost_per_lead ASC NULLS LAST) END::BIGINT AS cost_rank
FROM per_campaign
"""

COHORT_COST_EFFECTIVENESS_SQL = f"""
WITH {CLEAN_CTE}, {SPEND_CTE}
SELECT cohort, count(*) AS campaigns, sum(amount_spent) AS amount_spent,
       coalesce(sum(leads) FILTER (WHERE amount_spent IS NOT NULL), 0)::BIGINT AS leads,
       CASE WHEN coalesce(sum(leads) FILTER (WHERE amount_spent IS NOT NULL), 0) > 0
            THEN sum(amount_spent) / sum(leads) FILTER (WHERE amount_spent IS NOT NULL) END AS cost_per_lead
FROM per_campaign GROUP BY cohort
"""

UNMATCHED_CAMPAIGNS_SQL = f"""
WITH {CLEAN_CTE},
spend_ids AS (SELECT DISTINCT {_strip("utm_campaign_8")} AS utm_campaign_8 FROM campaigns),
lead_ids AS (
  SELECT utm_campaign_8, count(*) AS leads FROM clean
  WHERE utm_campaign_8 IS NOT NULL AND utm_campaign_8 NOT IN ({_ORGANIC}) GROUP BY 1
)
SELECT utm_campaign_8, 'no_spend' AS side, leads FROM lead_ids
WHERE utm_campaign_8 NOT IN (SELECT utm_campaign_8 FROM spend_ids WHERE utm_campaign_8 IS NOT NULL)
UNION ALL
SELECT utm_campaign_8, 'no_leads' AS side, 0::BIGINT AS leads FROM spend_ids
WHERE utm_campaign_8 NOT IN (SELECT utm_campaign_8 FROM clean WHERE utm_campaign_8 IS NOT NULL)
"""

CAMPAIGN_ID_COLLISIONS_SQL = f"""
WITH raw AS (
  SELECT utm_campaign_8 AS id FROM campaigns WHERE utm_campaign_8 IS NOT NULL
  UNION
  SELECT {_packed("utm_campaign_8")} AS id FROM marketing_sales WHERE {_packed("utm_campaign_8")} IS NOT NULL
)
SELECT lower({_strip("id")}) AS norm_id, list_sort(list(DISTINCT id)) AS variants, count(DISTINCT id) AS n_variants
FROM raw GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

CAMPAIGN_DAILY_LEADS_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(createDate AS DATE) AS day, utm_campaign_8, count(*) AS leads FROM clean
WHERE createDate IS NOT NULL AND utm_campaign_8 IS NOT NULL AND utm_campaign_8 NOT IN ({_ORGANIC})
GROUP BY 1, 2
"""

VISITOR_REPEAT_LEADS_SQL = f"""
WITH {CLEAN_CTE}
SELECT VisitorId, count(*) AS leads,
       count(DISTINCT utm_campaign_8) FILTER (WHERE utm_campaign_8 NOT IN ({_ORGANIC})) AS campaigns,
       min(createDate) AS first_lead, max(createDate) AS last_lead
FROM clean WHERE VisitorId IS NOT NULL GROUP BY VisitorId HAVING count(*) >= 2
"""

APPROX_TOP_CAMPAIGNS_SQL = f"""
WITH {LEADS_CTE}
SELECT utm_campaign_8, count(*)::DOUBLE AS leads FROM leads
WHERE utm_campaign_8 IS NOT NULL AND utm_campaign_8 NOT IN ({_JUNK})
GROUP BY utm_campaign_8 ORDER BY count(*) DESC, utm_campaign_8 ASC LIMIT 10
"""

RUN_SQL_FILE_SQL = EXTRACT_FORM_LEADS_SQL

SNAPSHOT_AUDIT_TABLE_SQL = "SELECT *, CAST(date_trunc('month', createDate) AS DATE) AS month FROM process_audit"

LEAD_UPSERT_BY_SUBMISSION_SQL = f"""
WITH {LEADS_CTE}
SELECT audit_id, state_id, storageId, createDate, modifiedDate, utm_campaign_8, fields, VisitorId FROM (
  SELECT *, row_number() OVER (PARTITION BY storageId ORDER BY modifiedDate DESC, audit_id DESC) AS _r
  FROM leads WHERE storageId IS NOT NULL)
WHERE _r = 1
"""

INCREMENTAL_AUDIT_EXTRACT_SQL = f"""
WITH {extract_cte()}
SELECT audit_id, state_id, field2, storageId, createDate, modifiedDate FROM extract
"""

STREAM_LEAD_INGEST_SQL = f"""
WITH {LEADS_CTE}
SELECT audit_id, state_id, storageId, createDate, utm_campaign_8, fields FROM leads
"""

STREAM_CAMPAIGN_DAILY_COUNTS_SQL = f"""
WITH {LEADS_CTE}
SELECT CAST(createDate AS DATE) AS day, utm_campaign_8, count(*) AS leads FROM leads
WHERE utm_campaign_8 IS NOT NULL AND utm_campaign_8 NOT IN ({_JUNK})
GROUP BY 1, 2
"""

PATCH_LEADS_SQL = f"""
WITH {LEADS_CTE}
SELECT audit_id, CASE WHEN audit_id % 7 = 0 AND utm_campaign_8 IS NOT NULL THEN upper(utm_campaign_8)
                      ELSE utm_campaign_8 END AS utm_campaign_8
FROM leads
"""

LEAD_SOURCE_MIX_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(date_trunc('month', createDate) AS DATE) AS month, utm_source_9, utm_medium_10,
       count(*) AS leads, count(DISTINCT VisitorId) AS visitors
FROM clean GROUP BY 1, 2, 3
"""

CAMPAIGN_COST_BY_START_MONTH_SQL = f"""
WITH {CLEAN_CTE}, {SPEND_CTE}
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, count(*) AS campaigns,
       sum(amount_spent) AS amount_spent,
       coalesce(sum(leads) FILTER (WHERE amount_spent IS NOT NULL), 0)::BIGINT AS leads,
       CASE WHEN coalesce(sum(leads) FILTER (WHERE amount_spent IS NOT NULL), 0) > 0
            THEN sum(amount_spent) / sum(leads) FILTER (WHERE amount_spent IS NOT NULL) END AS cost_per_lead
FROM per_campaign GROUP BY 1
"""

CONFLICTING_LEAD_RECORDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT audit_id, count(*) AS versions, count(DISTINCT utm_campaign_8) AS campaigns,
       count(DISTINCT VisitorId) AS visitors
FROM clean GROUP BY audit_id HAVING count(*) >= 2
"""


def statements() -> dict[str, str]:
    """Every statement, keyed by the name of the job it checks."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}
