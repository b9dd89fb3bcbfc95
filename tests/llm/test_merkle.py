"""Tests for the Merkle manifest's log and proofs against reference trees built level by level from synthetic rows."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.corpora import EDGE_CASE_TEXTS, build_expected_manifest, generate_text
from tests.support import to_sorted_tuples
from tonnewise.llm.merkle import Manifest, HashScheme, folded_root, write_manifest
from tonnewise.llm.postorder import TreeShape


@pytest.fixture
def dataset(frame):
    def build(rows):
        df = frame(
            "doc_id bigint, source string, lang string, n_chars bigint, text string",
            rows,
        ).repartition(3)
        return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})

    return build


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(8)
    rows_per_lang = {
        None: 9,
        "": 1,
        "-": 2,
        "de": 64,
        "en": 165,
        "Z": 8,
        "😀": 1,
        "￿": 65,
        "é": 27,
        "sv": 3,
    }
    langs = [lang for lang, size in rows_per_lang.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(langs))
    rows = [
        (n, rng.choice(["web", "", None]), lang, n or None, rng.choice(EDGE_CASE_TEXTS))
        for n, lang in zip(ids, langs)
    ]
    duplicate_id_rows = [
        (None, None, "fr", None, None),
        (None, "", "fr", 0, ""),
        (3, "a", "fr", 1, "x"),
        (3, "a", "fr", 1, "y"),
    ]
    return [
        *rows,
        *duplicate_id_rows * 3,
        (1, "web", "fr", 1, generate_text(rng, 100_000)),
    ]


@pytest.mark.parametrize("fan_out", [2, 3, 8])
def test_node_positions_follow_postorder(fan_out):
    for size in [*range(1, 100), 512, 513, 730]:
        shape = TreeShape(size, fan_out)
        log = list(shape.appended(enumerate("x" * size), 0, shape.height))
        assert [shape.position(level, index) for level, index, _ in log] == list(
            range(len(log))
        )
        assert (
            len(log)
            == shape.root_position + 1
            == sum(map(shape.width, range(shape.height + 1)))
        )


@pytest.mark.parametrize(("fan_out", "block_levels"), [(8, 4), (8, 1), (3, 2)])
def test_roots_and_proofs_match_reference_trees(
    spark, dataset, many_slices, tmp_path, fan_out, block_levels
):
    rows = make_skewed_rows()
    write_manifest(
        dataset(rows),
        str(tmp_path),
        HashScheme(fan_out=fan_out, block_levels=block_levels),
    )
    manifest = Manifest.read(spark, str(tmp_path))
    audit_rows = manifest.audit(dataset(rows[::-1])).collect()
    actual = [
        (row.doc_id, row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in audit_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], *rest) for row, *rest in build_expected_manifest(rows, fan_out)
    )
    assert all(row.verified and row.folded_root == manifest.root for row in audit_rows)

    logs = (
        manifest.log.groupBy("tree", "size")
        .agg(sort_array(collect_list("position")))
        .collect()
    )
    assert all(
        positions == list(range(TreeShape(size, fan_out).root_position + 1))
        for _, size, positions in logs
    )
    lowest_tier = pq.read_table(tmp_path / "log/v000001").to_pandas()
    assert set(lowest_tier.groupby(["tree", "block"]).position.diff().dropna()) == {1}


def test_audit_detects_modified_deleted_and_inserted_rows(dataset, tmp_path):
    rows = [(doc_id, "web", "en", 4, "Text") for doc_id in range(20)]
    manifest = write_manifest(dataset(rows), str(tmp_path))
    modified_rows = [
        (0, "web", "en", 4, "text"),
        (1, "web", "de", 4, "Text"),
        (2, "we", "ben", 4, "Text"),
        (3, "web"),
    ]
    failed_df = manifest.audit(dataset([*modified_rows, *rows[5:], (77,)])).where(
        "NOT verified"
    )
    outcomes = to_sorted_tuples(
        failed_df.selectExpr("doc_id", "leaf IS NOT NULL", "found_leaf IS NOT NULL")
    )
    assert outcomes == [
        *[(doc_id, True, True) for doc_id in range(4)],
        (4, True, False),
        (77, False, True),
    ]

    proof_df = manifest.with_proofs(manifest.entries().where("doc_id = 19"))
    assert to_sorted_tuples(proof_df.select("index", folded_root("leaf", "proof"))) == [
        (19, manifest.root)
    ]


def test_audit_detects_forged_row_with_existing_id_and_changed_duplicate_counts(
    dataset, tmp_path
):
    first, second, third = [(doc_id, "web", "en", 4, "Text") for doc_id in (1, 2, None)]
    manifest = write_manifest(dataset([first, second, third, third]), str(tmp_path))
    audit_df = manifest.audit(
        dataset([first, (1, "web", "en", 6, "Forged"), second, second, third])
    )
    outcomes = to_sorted_tuples(
        audit_df.selectExpr(
            "nvl(doc_id, 3)", "leaf IS NOT NULL", "found_leaf IS NOT NULL", "verified"
        )
    )
    verified_outcomes = [(doc_id, True, True, True) for doc_id in (1, 2, 3)]
    assert outcomes == to_sorted_tuples(
        [
            *verified_outcomes,
            (1, False, True, False),
            (2, False, True, False),
            (3, True, False, False),
        ]
    )


def test_log_rewritten_for_forged_rows_fails_verification_against_trusted_root(
    spark, dataset, tmp_path
):
    forged_df = dataset([(1, "web", "en", 6, "Forged")])
    trusted_root = "0" * 64
    manifest = write_manifest(forged_df, str(tmp_path))
    assert [
        row.verified
        for row in replace(manifest, root=trusted_root).audit(forged_df).collect()
    ] == [False]
    assert Manifest.read(spark, str(tmp_path), manifest.root).root == manifest.root
    with pytest.raises(ValueError, match="has the root"):
        Manifest.read(spark, str(tmp_path), trusted_root)


def test_interrupted_write_preserves_previous_manifest(
    spark, dataset, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, str(tmp_path))
    (row,) = (
        write_manifest(dataset([(1,)]), str(tmp_path)).audit(dataset([(1,)])).collect()
    )
    assert row.verified and row.proof == [] and row.leaf == row.subroot == row.root
    monkeypatch.setattr("tonnewise.llm.merkle.write_json", lambda *_: None)
    assert write_manifest(dataset([(2,)]), str(tmp_path)).root == row.root
    assert len(list(Path(tmp_path, "log").iterdir())) == 4


def test_empty_table_has_no_root(dataset, tmp_path):
    manifest = write_manifest(dataset([]), str(tmp_path))
    assert manifest.root is None and manifest.audit(dataset([])).collect() == []
