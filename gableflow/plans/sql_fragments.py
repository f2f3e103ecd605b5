"""DuckDB SQL fragments shared by the reference queries of several domains."""

from __future__ import annotations


def lenient_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Build SQL that trims a decimal string and truncates it to an integer. Invalid input yields null."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20]*')
        THEN TRY_CAST(regexp_extract({expr}, '-') || '0' || regexp_extract(split_part({expr}, '.', 1), '[0-9]+')
                      AS {data_type}) END"""


def chi_square_tests(observations_sql: str) -> str:
    """Build SQL for Pearson's chi-square test of independence between `a` and `b`, grouped by `test`.

    Each empty cell contributes its expected count; these sum to n minus the expected counts of the non-empty cells.
    The p-value is computed by summing the lower incomplete gamma series around its largest terms.
    """
    return f"""
    WITH cells AS (SELECT test, a, b, count(*)::DOUBLE AS observed FROM ({observations_sql}) GROUP BY ALL),
    expectations AS (
        SELECT *, sum(observed) OVER (PARTITION BY test, a) * sum(observed) OVER (PARTITION BY test, b)
                  / sum(observed) OVER (PARTITION BY test) AS expected
        FROM cells
    ), tests AS (
        SELECT test, sum(observed)::BIGINT AS row_count,
               (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS degrees_of_freedom,
               CASE WHEN degrees_of_freedom = 0 THEN 0
                    ELSE fsum((observed - expected) ^ 2 / expected) + sum(observed) - fsum(expected) END AS statistic
        FROM expectations GROUP BY test
    ), halves AS (SELECT *, degrees_of_freedom / 2 AS shape, greatest(statistic / 2, 1e-300) AS x FROM tests)
    SELECT test, row_count, statistic, degrees_of_freedom,
           CASE WHEN degrees_of_freedom = 0 THEN 1.0 ELSE round(greatest(0, 1 - list_sum([
               exp((shape + k) * ln(x) - x - lgamma(shape + k + 1))
               FOR k IN range(greatest(0, x - shape - 10 * sqrt(x) - 50)::BIGINT,
                              (greatest(0, x - shape) + 10 * sqrt(x) + 50)::BIGINT)
           ])), 6) END AS p_value
    FROM halves
    """
