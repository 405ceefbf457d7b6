"""Reference SQL for the queries, written for DuckDB over the same tables.

Each constant states what one query returns, independently of the Spark
plan, and the tests compare the two. The tables are views named after the
tables (``update_log``, ``metric_samples``, ...). Times are read as UTC.
The SQL runs a single engine over small data; it is a statement of the
result, not a plan.
"""

# Distinct update-log records, decoded into an event or a rejection reason.
DECODED_RECORDS = r"""
WITH raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         key, value, topic, "partition", "offset", "timestamp"
  FROM update_log
), txt AS (
  SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS record_ts,
         try(decode(key)) AS key_text, value IS NULL AS value_null,
         try(decode(value)) AS t
  FROM raw
), js AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t END AS j FROM txt
), typed AS (
  SELECT *,
    json_type(j) AS t_root,
    json_type(j, '$."$type"') AS t_tag,
    regexp_extract(json_extract_string(j, '$."$type"'), '[^.]*$') AS tag,
    coalesce(json_type(j, '$.customerId'), 'NULL') AS t_id,
    coalesce(json_type(j, '$.timestamp'), 'NULL') AS t_ts,
    json_extract_string(j, '$.timestamp') AS ts_text,
    coalesce(json_type(j, '$.name'), 'NULL') AS t_name,
    coalesce(json_type(j, '$.name.firstName'), 'NULL') AS t_name_f,
    coalesce(json_type(j, '$.name.lastName'), 'NULL') AS t_name_l,
    coalesce(json_type(j, '$.email'), 'NULL') AS t_email,
    coalesce(json_type(j, '$.email.type'), 'NULL') AS t_email_t,
    coalesce(json_type(j, '$.email.email'), 'NULL') AS t_email_e,
    coalesce(json_type(j, '$.phone'), 'NULL') AS t_phone,
    coalesce(json_type(j, '$.phone.type'), 'NULL') AS t_phone_t,
    coalesce(json_type(j, '$.phone.phoneNumber'), 'NULL') AS t_phone_n
  FROM js
), kinded AS (
  SELECT *,
    CASE WHEN t_tag = 'VARCHAR' THEN
      CASE tag WHEN 'NameUpdated' THEN 'name' WHEN 'EmailUpdated' THEN 'email'
               WHEN 'PhoneUpdated' THEN 'phone' WHEN 'CustomerUpdated' THEN 'customer' END
    END AS k,
    t_name IN ('NULL', 'OBJECT') AND t_name_f IN ('NULL', 'VARCHAR') AND t_name_l IN ('NULL', 'VARCHAR') AS name_ok,
    t_email IN ('NULL', 'OBJECT') AND t_email_t IN ('NULL', 'VARCHAR') AND t_email_e IN ('NULL', 'VARCHAR') AS email_ok,
    t_phone IN ('NULL', 'OBJECT') AND t_phone_t IN ('NULL', 'VARCHAR') AND t_phone_n IN ('NULL', 'VARCHAR') AS phone_ok,
    t_ts = 'NULL' OR (t_ts = 'VARCHAR' AND regexp_matches(ts_text,
      '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$')) AS ts_ok
  FROM typed
), decided AS (
  SELECT *,
    CASE WHEN value_null THEN 'null_value'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN t_root <> 'OBJECT' OR t_tag IS DISTINCT FROM 'VARCHAR' THEN 'missing_type'
         WHEN k IS NULL THEN 'unknown_type'
         WHEN NOT (t_id IN ('NULL', 'VARCHAR') AND ts_ok AND name_ok AND email_ok AND phone_ok)
           THEN 'bad_shape'
    END AS reason
  FROM kinded
)
SELECT topic, "partition", "offset", record_ts, key_text,
  CASE WHEN reason IS NULL THEN k END AS kind,
  CASE WHEN reason IS NULL THEN json_extract_string(j, '$.customerId') END AS customer_id,
  CASE WHEN reason IS NULL AND k IN ('name', 'customer') AND t_name = 'OBJECT'
       THEN {'firstName': json_extract_string(j, '$.name.firstName'),
             'lastName': json_extract_string(j, '$.name.lastName')} END AS name,
  CASE WHEN reason IS NULL AND k IN ('email', 'customer') AND t_email = 'OBJECT'
       THEN {'type': json_extract_string(j, '$.email.type'),
             'email': json_extract_string(j, '$.email.email')} END AS email,
  CASE WHEN reason IS NULL AND k IN ('phone', 'customer') AND t_phone = 'OBJECT'
       THEN {'type': json_extract_string(j, '$.phone.type'),
             'phoneNumber': json_extract_string(j, '$.phone.phoneNumber')} END AS phone,
  CASE WHEN reason IS NULL AND ts_text IS NOT NULL
       THEN CAST(CAST(ts_text AS TIMESTAMPTZ) AS TIMESTAMP) END AS payload_ts,
  reason
FROM decided
"""

DEAD_LETTERS = f"""
SELECT topic, "partition", "offset", record_ts, reason
FROM ({DECODED_RECORDS}) d WHERE reason IS NOT NULL
"""

# Accepted events numbered per key in arrival order.
MERGED_UPDATES = f"""
WITH d AS ({DECODED_RECORDS}),
stamped AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ts
  FROM d WHERE topic IN ('name-updates', 'email-updates', 'phone-updates')
)
SELECT key_text AS customer_key,
  row_number() OVER (PARTITION BY key_text ORDER BY stream_ts, topic, "offset") AS seq,
  topic, "partition", "offset", date_trunc('millisecond', record_ts) AS ts, stream_ts,
  kind, customer_id, name, email, phone
FROM stamped WHERE reason IS NULL AND key_text IS NOT NULL
"""

ATTRIBUTE_VERSIONS = f"""
WITH m AS ({MERGED_UPDATES}),
v AS (
  SELECT customer_key,
    CASE kind WHEN 'name' THEN 'names' WHEN 'email' THEN 'emails' ELSE 'phones' END AS attribute,
    seq, ts AS start, name, email, phone
  FROM m WHERE kind IN ('name', 'email', 'phone')
)
SELECT customer_key, attribute,
  row_number() OVER (PARTITION BY customer_key, attribute ORDER BY seq) AS version,
  seq, start,
  lead(start) OVER (PARTITION BY customer_key, attribute ORDER BY seq) AS "end",
  name, email, phone
FROM v
"""

ATTRIBUTE_HISTORY = f"""
SELECT customer_key, attribute, version, seq, start, "end",
  CASE attribute WHEN 'names' THEN to_json(name) WHEN 'emails' THEN to_json(email)
                 ELSE to_json(phone) END AS element
FROM ({ATTRIBUTE_VERSIONS}) h
"""

CUSTOMER_IDS = f"""
SELECT customer_key, arg_min(customer_id, seq) FILTER (WHERE customer_id IS NOT NULL) AS customer_id
FROM ({MERGED_UPDATES}) m GROUP BY customer_key
"""

CURRENT_NAME = f"""
WITH last AS (
  SELECT customer_key, arg_max_null(name, seq) FILTER (WHERE kind = 'name') AS name
  FROM ({MERGED_UPDATES}) m GROUP BY customer_key
)
SELECT customer_key, name.firstName AS first_name, name.lastName AS last_name FROM last
"""

CUSTOMER_ACTIVITY = f"""
SELECT customer_key,
  count(*) FILTER (WHERE kind = 'name') AS name_events,
  count(*) FILTER (WHERE kind = 'email') AS email_events,
  count(*) FILTER (WHERE kind = 'phone') AS phone_events,
  count(*) FILTER (WHERE kind = 'customer') AS customer_events,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM ({MERGED_UPDATES}) m GROUP BY customer_key
"""

LATE_VERSIONS = f"""
SELECT customer_key, attribute, version, start, "end",
  epoch_ms(start) - epoch_ms("end") AS lag_ms
FROM ({ATTRIBUTE_VERSIONS}) h WHERE "end" < start
"""

PHONE_PAIRS = f"""
WITH h AS ({ATTRIBUTE_VERSIONS}), ids AS ({CUSTOMER_IDS})
SELECT regexp_replace(h.phone.phoneNumber, '[^0-9]', '', 'g') AS phone, ids.customer_id,
  min(h.start) AS first_start, count(*) AS held_versions
FROM h JOIN ids USING (customer_key)
WHERE h.attribute = 'phones' AND h.phone IS NOT NULL AND h.phone.phoneNumber IS NOT NULL
  AND ids.customer_id IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMERS_PER_PHONE = f"""
SELECT phone, list(customer_id ORDER BY first_start, customer_id) AS customer_ids,
  count(*) AS n_customers
FROM ({PHONE_PAIRS}) p GROUP BY phone
"""

SHARED_PHONES = f"""
SELECT phone, customer_ids FROM ({CUSTOMERS_PER_PHONE}) c WHERE n_customers > 1
"""

# Log reports, with T = 2026-03-15 00:00:00 UTC.
OFFSETS = """
SELECT topic, "partition",
  coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00'), -1)
    AS start_offset,
  max("offset") + 1 AS end_offset
FROM update_log GROUP BY topic, "partition"
"""

OFFSETS_AT_TIME = f"""SELECT topic, "partition", start_offset FROM ({OFFSETS}) o"""

END_OFFSETS = f"""SELECT topic, "partition", end_offset FROM ({OFFSETS}) o"""

MESSAGES_SINCE = f"""
SELECT topic, sum(CASE WHEN start_offset >= 0 THEN end_offset - start_offset ELSE 0 END) AS messages
FROM ({OFFSETS}) o GROUP BY topic
"""

OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM update_log),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset FROM o)
SELECT topic, "partition", "offset" AS after_offset, next_offset, next_offset - "offset" - 1 AS missing
FROM n WHERE next_offset - "offset" > 1
"""

PRODUCER_RETRIES = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
           FROM update_log),
p AS (SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag("offset") OVER w AS po
      FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", po AS first_offset FROM p
WHERE key IS NOT NULL AND value IS NOT NULL AND key = pk AND value = pv
"""

TOPIC_INVENTORY = r"""
WITH used AS (
  SELECT topic, count(DISTINCT "partition") AS partitions_with_data,
         count(DISTINCT ("partition", "offset")) AS records
  FROM update_log GROUP BY topic
)
SELECT c.topic, c.partitions, c.replication_factor,
  nullif(regexp_extract(c.configs, '(^|,)cleanup\.policy=([^,]*)', 2), '') AS cleanup_policy,
  coalesce(u.partitions_with_data, 0) AS partitions_with_data, coalesce(u.records, 0) AS records
FROM topic_catalog c LEFT JOIN used u USING (topic)
"""

UPDATES_PER_HOUR = f"""
SELECT date_trunc('hour', ts) AS hour, kind, count(*) AS events,
  count(DISTINCT customer_key) AS customers
FROM ({MERGED_UPDATES}) m GROUP BY 1, 2
"""

# Metric queries. A label's value is read from the label text; '' if absent.
# NaN is tested through the value's text, which holds for every NaN bit pattern.
VALID = "CAST(value AS VARCHAR) NOT IN ('nan', '-nan')"
SAMPLES = """
SELECT DISTINCT metric, labels, CAST(ts AS TIMESTAMP) AS ts, value FROM metric_samples
"""


def label(name: str) -> str:
    return f"""coalesce(regexp_extract(labels, '[{{,]{name}="([^"]*)"', 1), '')"""


METRIC_SELECT = f"""
SELECT metric, labels, ts, value FROM ({SAMPLES}) s
WHERE metric = 'streams_task_dropped_records_total' AND {label('job')} = 'profile-builder'
  AND regexp_full_match({label('task_id')}, '0_.*') AND {VALID} AND value > 0
"""


def step_values(metric: str) -> str:
    return f"""
SELECT metric, labels, date_trunc('hour', ts) AS hour, arg_max(value, ts) AS value
FROM ({SAMPLES}) s WHERE metric = '{metric}' AND {VALID}
GROUP BY metric, labels, date_trunc('hour', ts)
"""


METRIC_ROLLUP = f"""
SELECT hour, {label('job')} AS job, sum(value) AS total, avg(value) AS mean,
  min(value) AS low, max(value) AS high, count(*) AS series
FROM ({step_values('streams_task_process_total')}) v GROUP BY 1, 2
"""

THREAD_POLL_RATIO = f"""
SELECT hour, {label('job')} AS job, avg(value) AS ratio
FROM ({step_values('streams_thread_poll_ratio')}) v GROUP BY 1, 2
"""

BROKER_REQUEST_LATENCY = f"""
SELECT hour, {label('request')} AS request, avg(value) AS p99_ms
FROM ({step_values('broker_request_latency_p99')}) v GROUP BY 1, 2
"""

METRICS_SIDE_BY_SIDE = f"""
SELECT {label('instance')} AS instance, hour,
  max(value) FILTER (WHERE {label('area')} = 'heap') AS heap,
  max(value) FILTER (WHERE {label('area')} = 'nonheap') AS nonheap
FROM ({step_values('jvm_memory_bytes_used')}) v GROUP BY 1, 2
"""

METRIC_SNAPSHOT = f"""
SELECT metric, labels, max(ts) AS ts, arg_max(value, ts) AS value FROM ({SAMPLES}) s
WHERE ts > TIMESTAMP '2026-03-30 16:00:00' AND ts <= TIMESTAMP '2026-03-30 18:00:00'
  AND {VALID}
GROUP BY metric, labels
"""

SERIES_SUMMARY = f"""
SELECT metric, labels, count(*) AS samples,
  avg(value) FILTER (WHERE {VALID}) AS mean,
  min(value) FILTER (WHERE {VALID}) AS low,
  max(value) FILTER (WHERE {VALID}) AS high,
  arg_max(value, ts) AS last,
  arg_max(value, ts) FILTER (WHERE {VALID}) AS last_valid
FROM ({SAMPLES}) s GROUP BY metric, labels
"""

LABEL_VALUES = f"""
SELECT DISTINCT {label('task_id')} AS value FROM ({SAMPLES}) s
WHERE metric = 'streams_task_process_total'
  AND regexp_full_match({label('job')}, 'profile-.*|phone-.*') AND {label('task_id')} <> ''
"""

INGEST_ROUTING = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM ingest_requests),
t AS (
  SELECT request_id, CAST(received_at AS TIMESTAMP) AS received_at, route,
    CASE route WHEN '/name' THEN 'name' WHEN '/email' THEN 'email' WHEN '/phone' THEN 'phone' END AS k,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM r
), c AS (
  SELECT *, json_type(j) AS t_root,
    coalesce(json_type(j, '$.customerId'), 'NULL') AS t_id,
    coalesce(json_type(j, '$.' || k), 'NULL') AS t_p,
    coalesce(json_type(j, '$.' || k || '.' || CASE k WHEN 'name' THEN 'firstName' ELSE 'type' END), 'NULL') AS t_f1,
    coalesce(json_type(j, '$.' || k || '.' || CASE k WHEN 'name' THEN 'lastName' WHEN 'email' THEN 'email' ELSE 'phoneNumber' END), 'NULL') AS t_f2
  FROM t
), d AS (
  SELECT *,
    CASE WHEN k IS NULL THEN 'bad_route'
         WHEN j IS NULL OR t_root <> 'OBJECT' THEN 'bad_body'
         WHEN NOT (t_id IN ('NULL', 'VARCHAR') AND t_p IN ('NULL', 'OBJECT')
                   AND t_f1 IN ('NULL', 'VARCHAR') AND t_f2 IN ('NULL', 'VARCHAR')) THEN 'bad_shape'
    END AS reason
  FROM c
)
SELECT request_id, received_at,
  CASE WHEN reason IS NULL THEN k || '-updates' END AS topic,
  CASE WHEN reason IS NULL THEN k END AS kind,
  CASE WHEN reason IS NULL THEN json_extract_string(j, '$.customerId') END AS customer_id,
  CASE WHEN reason IS NULL AND t_p = 'OBJECT' THEN
    CASE k WHEN 'name' THEN json_object('firstName', json_extract_string(j, '$.name.firstName'),
                                        'lastName', json_extract_string(j, '$.name.lastName'))
           WHEN 'email' THEN json_object('type', json_extract_string(j, '$.email.type'),
                                         'email', json_extract_string(j, '$.email.email'))
           ELSE json_object('type', json_extract_string(j, '$.phone.type'),
                            'phoneNumber', json_extract_string(j, '$.phone.phoneNumber')) END
  END AS payload_json,
  reason
FROM d
"""

KEY_SPELLING_VARIANTS = """
WITH k AS (SELECT DISTINCT ON (topic, "partition", "offset") try(decode(key)) AS key_text
           FROM update_log)
SELECT lower(trim(key_text)) AS normalized_key, count(DISTINCT key_text) AS spellings,
  list(DISTINCT key_text ORDER BY key_text) AS variants, count(*) AS records
FROM k WHERE key_text IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT key_text) > 1
"""

PARTITION_HEALTH = f"""
WITH d AS ({DECODED_RECORDS}),
s AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM d
)
SELECT topic, "partition",
  count(*) FILTER (WHERE reason IS NULL AND key_text IS NOT NULL) AS processed,
  count(*) FILTER (WHERE NOT (reason IS NULL AND key_text IS NOT NULL)) AS dropped,
  count(DISTINCT key_text) AS distinct_keys,
  count(*) FILTER (WHERE prev_max > record_ts) AS late_records,
  coalesce(max(greatest(epoch_ms(prev_max) - epoch_ms(record_ts), 0)), 0) AS max_lateness_ms
FROM s GROUP BY topic, "partition"
"""

# Drop-rate guard with W = 30 s and threshold 0.1, as a range self-join.
ERROR_RATE_GUARD = f"""
WITH d AS ({DECODED_RECORDS}),
s AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock
  FROM d WHERE topic IN ('name-updates', 'email-updates', 'phone-updates')
),
drops AS (
  SELECT "partition" AS task_partition, topic, "offset", coalesce(reason, 'null_key') AS reason, clock
  FROM s WHERE NOT (reason IS NULL AND key_text IS NOT NULL)
),
scored AS (
  SELECT a.task_partition, a.topic, a."offset", a.reason, a.clock,
    count(b.clock) AS earlier_drops
  FROM drops a LEFT JOIN drops b
    ON b.task_partition = a.task_partition
   AND (b.clock, b.topic, b."offset") < (a.clock, a.topic, a."offset")
   AND b.clock > a.clock - INTERVAL 30 SECOND
  GROUP BY ALL
)
SELECT *, earlier_drops / 30.0 AS rate, earlier_drops / 30.0 > 0.1 AS over_threshold FROM scored
"""
