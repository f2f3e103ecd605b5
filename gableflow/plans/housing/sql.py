"""DuckDB reference SQL for independently verifying the house-price query results.

Fitted models and approximate results have no reference SQL; their tests use brute-force implementations.
"""

from gableflow.plans.housing.sales import (
    AREA_COLUMNS,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE,
)
from gableflow.plans.sql_fragments import chi_square_tests, lenient_integer


def _render_per_column(
    template: str, columns=NUMERIC_COLUMNS, separator: str = ", "
) -> str:
    """Render `template` for each column, replacing `@` with the column name, and join with `separator`."""
    return separator.join(template.replace("@", name) for name in columns)


def _typed(table: str, numeric_columns=(*NUMERIC_COLUMNS, PRICE)) -> str:
    casts = _render_per_column(f"{lenient_integer('@')} AS @", numeric_columns)
    return f"(SELECT * REPLACE ({casts}) FROM {table})"


def _unpivot(table: str, columns, value_template: str = "@") -> str:
    return f"""(SELECT id, unnest([{_render_per_column("'@'", columns)}]) AS column_name, unnest(range({len(columns)})) AS place,
                       unnest([{_render_per_column(value_template, columns)}]) AS value FROM {table})"""


def _unpivot_categoricals(table: str) -> str:
    return f"""(SELECT * RENAME (value AS level) FROM {_unpivot(table, CATEGORICAL_COLUMNS, "coalesce(@, 'NA')")})"""


_SALES = _typed("house_sales")
_HAS_NUMBERS = _render_per_column("@ IS NOT NULL", separator=" AND ")
_HAS_AREAS = _render_per_column("@ IS NOT NULL", AREA_COLUMNS, " AND ")
_IS_TRAIN = "('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT % 100 < 70"
_BEDROOM_BUCKET = _render_per_column(
    "CASE WHEN @ < 3 THEN 0 WHEN @ < 5 THEN 1 WHEN @ >= 5 THEN 2 END",
    ["bedroom_abv_gr"],
)
_MIN_MAX_RANGES = f"""(SELECT {_render_per_column("min(@)::DOUBLE AS @_min, max(@)::DOUBLE AS @_max")}
               FROM {_SALES} WHERE {_HAS_NUMBERS} HAVING count(*) > 0)"""
_SCALED_COLUMNS = _render_per_column(
    "CASE WHEN @_min = @_max THEN 0.5 ELSE (@ - @_min) / (@_max - @_min) END AS @_scaled"
)

BASELINE_COLUMNS = (
    f"SELECT id, {_render_per_column('@', AREA_COLUMNS)}, sale_price FROM house_sales"
)

INTEGER_COLUMNS = f"SELECT id, {_render_per_column('@ AS @_int', (*NUMERIC_COLUMNS, PRICE))} FROM {_SALES}"

BASELINE_FEATURES = f"""
SELECT id, sale_price, [{_render_per_column("@", AREA_COLUMNS)}]::DOUBLE[] AS features FROM {_SALES} WHERE {_HAS_AREAS}
"""

AREA_VECTORS = f"SELECT id, {_render_per_column('[@::DOUBLE] AS @_vector', AREA_COLUMNS)} FROM {_SALES} WHERE {_HAS_AREAS}"

ROW_VALIDITY = f"""
SELECT id, {_HAS_NUMBERS} AS kept, concat_ws(',', {_render_per_column("CASE WHEN @ IS NULL THEN '@' END")}) AS bad_columns
FROM {_SALES}
"""

SPLIT_ASSIGNMENTS = f"SELECT id, CASE WHEN {_IS_TRAIN} THEN 'train' ELSE 'test' END AS split FROM house_sales"

SCALED_SALES = f"SELECT id, {_SCALED_COLUMNS} FROM {_SALES}, {_MIN_MAX_RANGES} WHERE {_HAS_NUMBERS}"

SCALED_NEW_HOUSES = f"""
SELECT id, {_SCALED_COLUMNS}, {_render_per_column("(@ < @_min OR @ > @_max)::INTEGER", separator=" + ")} AS out_of_range
FROM {_typed("unpriced_houses", NUMERIC_COLUMNS)}, {_MIN_MAX_RANGES} WHERE {_HAS_NUMBERS}
"""

BEDROOM_BUCKETS = (
    f"SELECT id, bedroom_abv_gr AS bedrooms, {_BEDROOM_BUCKET} AS bucket FROM {_SALES}"
)

VOCABULARY = f"""
SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) - 1)::INTEGER AS level_index,
       count(*) AS row_count
FROM {_unpivot_categoricals("house_sales")} GROUP BY column_name, level
"""

UNSEEN_LEVELS = f"""
SELECT column_name, level, count(*) AS row_count
FROM {_unpivot_categoricals("unpriced_houses")} ANTI JOIN ({VOCABULARY}) USING (column_name, level) GROUP BY ALL
"""

ONE_HOT_POSITIONS = f"""
WITH levels AS {_unpivot_categoricals("house_sales")},
kept AS (
    SELECT place, level, count(*) AS row_count FROM levels GROUP BY place, level
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*), level DESC) > 1
), slots AS (
    SELECT place, level, (row_number() OVER (ORDER BY place, row_count DESC, level) - 1)::INTEGER AS slot FROM kept
)
SELECT id, (SELECT count(*) FROM slots)::INTEGER AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_positions
FROM levels LEFT JOIN slots USING (place, level) GROUP BY id
"""

FEATURE_VECTORS = f"""
WITH vectors AS (
    SELECT id, sale_price AS label, width + {len(NUMERIC_COLUMNS) + 1} AS total_width,
           range({len(NUMERIC_COLUMNS)}) || [slot + {len(NUMERIC_COLUMNS)} FOR slot IN hot_positions] || [total_width - 1] AS places,
           [{_render_per_column("@")}] || [1 FOR slot IN hot_positions] || [{_BEDROOM_BUCKET}] AS entries
    FROM {_SALES} JOIN ({ONE_HOT_POSITIONS}) USING (id) WHERE {_HAS_NUMBERS}
)
SELECT id, label, total_width AS width,
       list_where(places, [entry <> 0 FOR entry IN entries])::INTEGER[] AS feature_positions,
       [entry::DOUBLE FOR entry IN entries IF entry <> 0] AS feature_values
FROM vectors
"""

_TRAINING_VALUES = f"""
SELECT unnest([{_render_per_column("'@'")}]) AS test, unnest([{_render_per_column("@")}]) AS a, sale_price AS b
FROM {_SALES} WHERE {_HAS_NUMBERS} AND sale_price IS NOT NULL AND {_IS_TRAIN}
"""

PRICE_CHI_SQUARE = f"""
SELECT test AS feature, statistic, degrees_of_freedom, p_value FROM ({chi_square_tests(_TRAINING_VALUES)})
"""

TOP_FEATURES = f"""
SELECT feature, (list_position([{_render_per_column("'@'")}], feature) - 1)::INTEGER AS feature_index,
       row_number() OVER (ORDER BY p_value, feature_index)::INTEGER AS feature_rank
FROM ({PRICE_CHI_SQUARE}) QUALIFY feature_rank <= 20
"""

TOP_FEATURE_VECTORS = f"""
WITH chosen AS (SELECT coalesce(list(feature_index + 1 ORDER BY feature_index), []) AS places FROM ({TOP_FEATURES}))
SELECT id, sale_price AS label, list_select([{_render_per_column("@")}], places)::DOUBLE[] AS features,
       NOT ({_HAS_NUMBERS}) AS recovered
FROM {_SALES}, chosen WHERE list_count(features) = len(features)
"""

NUMERIC_PROFILE = f"""
SELECT column_name, count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (value = 'NA') AS na_rows,
       count(value) - na_rows - count(number) AS unreadable_rows, count(number) AS number_rows,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value, stddev_pop(number) AS sd_value
FROM (SELECT *, {lenient_integer("value")} AS number FROM {_unpivot("house_sales", (*NUMERIC_COLUMNS, PRICE))})
GROUP BY column_name
"""

NUMERIC_CORRELATIONS = f"""
WITH usable AS (SELECT * FROM {_SALES} WHERE {_HAS_NUMBERS} AND sale_price IS NOT NULL),
numbers AS {_unpivot("usable", (*NUMERIC_COLUMNS, PRICE))},
names AS (SELECT unnest([{_render_per_column("'@'", (*NUMERIC_COLUMNS, PRICE))}]) AS name, unnest(range({len(NUMERIC_COLUMNS) + 1})) AS place),
measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, corr(a.value, b.value) AS correlation
    FROM numbers a JOIN numbers b ON a.id = b.id AND a.place < b.place GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, (SELECT count(*) FROM usable) AS row_count,
       CASE WHEN isfinite(correlation) THEN correlation END AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN measured ON column_a = a.name AND column_b = b.name
"""

_LEVELS_WITH_PRICE_BAND = f"""
SELECT column_name AS test, level AS a, floor(sale_price / 100000) AS b
FROM {_unpivot_categoricals("house_sales")} JOIN {_SALES} USING (id) WHERE sale_price IS NOT NULL
"""

PRICE_BAND_CHI_SQUARE = f"""
SELECT test AS column_name, statistic, degrees_of_freedom, p_value FROM ({chi_square_tests(_LEVELS_WITH_PRICE_BAND)})
"""

IMPUTED_NUMERIC_VALUES = f"""
WITH sold AS {_unpivot(_SALES, NUMERIC_COLUMNS)}, unpriced AS {_unpivot(_typed("unpriced_houses", NUMERIC_COLUMNS), NUMERIC_COLUMNS)},
     medians AS (SELECT place, median(value::DOUBLE) AS fill FROM sold WHERE {_IS_TRAIN} GROUP BY place)
SELECT source, id, list(coalesce(value, fill) ORDER BY place) AS features,
       (count(fill) FILTER (value IS NULL))::INTEGER AS filled_count
FROM (SELECT 'house_sales' AS source, * FROM sold UNION ALL SELECT 'unpriced_houses', * FROM unpriced)
LEFT JOIN medians USING (place) GROUP BY source, id
"""
