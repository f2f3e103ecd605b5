"""Edge-case documents and reference implementations shared by the operator tests."""

from collections import Counter

from pyspark.sql.functions import length, lit

from gableflow.session import create_local_df

PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))
# Synthetic data: nulls, blanks, duplicate rows and ids, boundary ids, non-ASCII text and very long documents.
EDGE_CASE_ROWS = [
    (1, PROSE),
    (1, PROSE),
    (1, "Another text under a repeated id."),
    (2, None),
    (3, ""),
    (4, " \n\t\r\n"),
    (None, "A text without any id."),
    (-(2**63), "Smallest id: naïve café, 日本語 and 🙂 too"),
    (2**63 - 1, "It's <|endoftext|> the  END\x00.\n\n\nReally"),
    (5, PROSE),
    (6, " ".join(f"w{i * 7919 % 10007}" for i in range(30_000))),
    (7, "x" * 20_000),
]
# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "score",
    "kept",
    "lines",
    "fingerprint",
    "spans",
    "ids",
    "length",
    "group",
    "n_words",
    "a.b",
]


def make_documents(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, with null metadata and extra columns to test name collisions."""
    metadata = {
        "lang": lit(None).cast("string"),
        "source": lit(None).cast("string"),
        "n_chars": length("text"),
    }
    docs = create_local_df(spark, rows, "doc_id long, text string").withColumns(
        metadata
    )
    return docs.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def row_counts(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_columns_untouched(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == "extra"
        for row in result_df.collect()
        for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]
