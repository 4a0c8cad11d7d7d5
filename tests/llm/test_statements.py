"""Test corpus queries against their reference SQL, using the sample tables plus edge-case rows."""

import duckdb
import pytest

from kerbstone.llm import queries, statements
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

# All addresses and numbers are synthetic.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "a b c d e a b c d e\n\n\nsame\nsame\r\nsame",
    "jo@a.example@b.example 1.2.3.256 010.2.3.4.5 4111 1111-1111 1111, +1 (555) 010-0199",
]
PAGES = [
    (-1, None, None),
    (-2, "", "http://a.example/a b\u00a0"),
    (None, "é😀"),
    (-3, "é😀"),
]


@pytest.fixture(scope="module")
def folder(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        *enumerate(TEXTS, -len(TEXTS)),
        *[(-99, generate_text(0)), (None, generate_text(0))] * 2,
    ]
    edge_case_dfs = {
        "documents": create_df(spark, documents),
        "pages": create_df(spark, PAGES, "page_id long, html string, url string"),
    }
    for name, edge_case_df in edge_case_dfs.items():
        sample_df = queries.read_corpus_table(spark, sample_dir, name)
        sample_df.unionByName(edge_case_df, allowMissingColumns=True).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.quality_verdicts, "documents", statements.TEXT_MEASURES_SQL),
        (
            queries.personal_data_report,
            "documents",
            statements.PERSONAL_DATA_COUNTS_SQL,
        ),
        (
            queries.near_duplicate_components,
            "documents",
            statements.NEAR_DUPLICATE_COMPONENTS_SQL,
        ),
        (queries.archive_round_trip, "pages", statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["quality", "personal_data", "near_duplicates", "archives"],
)
def test_query_matches_reference_sql(spark, folder, query, table, statement):
    sql = f"WITH {table} AS (FROM '{folder}/{table}.parquet/*.parquet') FROM ({statement})"
    assert assert_matches_sql(query(spark, folder), sql, folder) > 200


def test_nearest_embeddings_meets_recall_target_on_sample(spark, large_sample_dir):
    vectors = queries.read_corpus_table(spark, large_sample_dir, "embeddings").toArrow()
    exact_knn_sql = """
        SELECT q.vec_id, v.vec_id,
            list_distance(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS gap
        FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY gap, v.vec_id) <= 10
    """
    rows = duckdb.from_arrow(vectors).query("vectors", exact_knn_sql).fetchall()
    ground_truth = {(query_id, vec_id): distance for query_id, vec_id, distance in rows}
    results = queries.nearest_embeddings(spark, large_sample_dir).collect()
    hits = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
    assert len(results) == len(ground_truth)
    assert len(hits) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
