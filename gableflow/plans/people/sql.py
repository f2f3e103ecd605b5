"""DuckDB reference SQL for independently verifying the people query results."""

PEOPLE_PER_GENDER = (
    "SELECT gender, count(*) AS people FROM user_profiles GROUP BY gender"
)
