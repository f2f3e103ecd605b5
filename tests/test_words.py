from gableflow.plans.text import words
from gableflow.session import create_local_df
from gableflow.sources.text import read_lines
from gableflow.streaming.tables import UpsertTable
from tests.helpers import delete_last_commit, collect_tuples


def test_top_tokens_break_ties_by_token_descending(spark, tmp_path):
    (tmp_path / "one.txt").write_text("a a B\n\n", encoding="utf-8")
    (tmp_path / "two.txt").write_text("😀 ｚ  \n   \n", encoding="utf-8")
    top_df = words.commonest_tokens(read_lines(spark, str(tmp_path)))
    assert sorted(collect_tuples(top_df)) == [
        (1, "a", 2),
        (2, "😀", 1),
        (3, "ｚ", 1),
        (4, "B", 1),
        (5, "", 1),
    ]


def test_streaming_word_counts_resume_and_upsert_only_changed_rows(
    spark, tmp_path, output, run
):
    def append_and_count_words(*texts):
        documents_df = create_local_df(
            spark, [(text,) for text in texts], "text string"
        )
        documents_df.write.parquet(str(tmp_path / "in"), mode="append")
        return dict(
            collect_tuples(
                words.start_word_counts(
                    spark, str(tmp_path / "in"), output, run
                ).result()
            )
        )

    assert append_and_count_words("a b\na", None) == {"a": 2, "b": 1}
    delete_last_commit(run)
    assert append_and_count_words("b c") == {"a": 2, "b": 2, "c": 1}
    assert sorted(
        collect_tuples(UpsertTable.open(spark, output).changes.read([1]))
    ) == [("b", 2, 1), ("c", 1, 1)]
