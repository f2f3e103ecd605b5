"""DuckDB batch reference queries used to independently verify the telemetry query results."""

_READINGS = r"""(
    SELECT DISTINCT message_id, topic, client_id, sent_time, TRY_CAST(reading AS DOUBLE) AS "percent"
    FROM usage_messages
    WHERE client_id IS NOT NULL AND regexp_full_match(reading, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND "percent" BETWEEN 0 AND 100
)"""

USAGE_PERCENTAGES = """
SELECT client_id, sample_time, CASE WHEN isfinite(cpu) THEN cpu END AS cpu_pct,
       CASE WHEN isfinite(memory) THEN memory END AS mem_pct
FROM (SELECT *, cpu_load * 100 AS cpu, (total_bytes - free_bytes::DOUBLE) / total_bytes * 100 AS memory
      FROM host_samples)
"""

CPU_PERCENTAGES = f"SELECT client_id, sample_time, cpu_pct FROM ({USAGE_PERCENTAGES}) WHERE cpu_pct IS NOT NULL"

MEMORY_PERCENTAGES = f"SELECT client_id, sample_time, mem_pct FROM ({USAGE_PERCENTAGES}) WHERE mem_pct IS NOT NULL"

FLEET_SUMMARY = """
WITH records AS (
    SELECT client_id, sample_time, unnest(['cpu-monitor', 'mem-monitor']) AS topic,
           unnest([cpu_load * 100, (total_bytes::DOUBLE - free_bytes) / total_bytes * 100]) AS usage
    FROM host_samples WHERE cpu_load IS NOT NULL AND free_bytes IS NOT NULL AND total_bytes IS NOT NULL
), checked AS (SELECT *, (usage BETWEEN 0 AND 100) IS TRUE AS is_valid FROM records)
SELECT topic, client_id, count(*) AS record_count, count(*) FILTER (NOT is_valid) AS invalid_count,
       avg(usage) FILTER (is_valid) AS mean_pct, max(usage) FILTER (is_valid) AS max_pct,
       max(sample_time) FILTER (is_valid) AS last_time,
       last(usage ORDER BY sample_time, usage) FILTER (is_valid) AS last_pct
FROM checked GROUP BY ALL
"""

SAMPLE_GAPS = """
WITH neighbours AS (
    SELECT client_id, sample_time AS last_seen, max(sample_time) OVER () AS latest,
           lead(sample_time) OVER (PARTITION BY client_id ORDER BY sample_time) AS resumed
    FROM (SELECT DISTINCT client_id, sample_time FROM host_samples)
)
SELECT client_id, last_seen, resumed,
       (epoch_us(coalesce(resumed, latest)) - epoch_us(last_seen)) / 1e6 AS silent_seconds
FROM neighbours WHERE silent_seconds > 10
"""

OVERLOAD_PERIODS = """
WITH peaks AS (
    SELECT client_id, sample_time, max(cpu_load) AS peak
    FROM host_samples WHERE cpu_load BETWEEN 0 AND 1 AND NOT isnan(cpu_load) GROUP BY ALL
), marked AS (
    SELECT *, lag(peak) OVER host >= 0.9 AND sample_time <= lag(sample_time) OVER host + INTERVAL 10 SECOND AS continues
    FROM peaks WINDOW host AS (PARTITION BY client_id ORDER BY sample_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY client_id ORDER BY sample_time) AS spell
    FROM marked
)
SELECT client_id, min(sample_time) AS spell_start, max(sample_time) AS spell_end, count(*) AS samples,
       avg(peak) * 100 AS mean_pct
FROM numbered WHERE peak >= 0.9 GROUP BY client_id, spell HAVING count(*) >= 5
"""

MINUTE_STATS = f"""
SELECT topic, client_id, date_trunc('minute', sent_time) AS window_start, count(*) AS readings,
       avg("percent") AS mean_pct, min("percent") AS min_pct, max("percent") AS max_pct
FROM {_READINGS} GROUP BY ALL
"""

FLEET_STATUS = f"""
SELECT topic, client_id, message_id, sent_time, "percent" FROM {_READINGS}
QUALIFY row_number() OVER (PARTITION BY topic, client_id ORDER BY sent_time DESC, message_id DESC) = 1
"""

READING_PAIRS = f"""
SELECT cpu.message_id AS cpu_message_id, memory.message_id AS mem_message_id, client_id, cpu.sent_time,
       cpu."percent" AS cpu_pct, memory."percent" AS mem_pct
FROM {_READINGS} AS cpu JOIN {_READINGS} AS memory USING (client_id)
WHERE cpu.topic = 'cpu-monitor' AND memory.topic = 'mem-monitor'
  AND memory.sent_time BETWEEN cpu.sent_time AND cpu.sent_time + INTERVAL 1 SECOND
"""
