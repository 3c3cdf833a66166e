"""Which documents the stages of the corpus pipeline keep."""

import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline
import pytest
from outletlens.llm import language

DOCS = "doc_id long, text string, lang string, n_chars long"


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "a clean text", None, 12), (2, "123 !", None, 5), (3, None, None, None)], DOCS)
    found = language.identify(docs, language.train_on_documents(docs), keep=("doc_id",)).collect()
    assert {(r.doc_id, r.lang_pred, r.score) for r in found} == {(k, "und", 0.0) for k in (1, 2, 3)}
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_copies_with_blank_lines_go(spark):
    text = "the first paragraph of a text\n\nand then a second one\n \u00a0\nthe third paragraph ends it"
    docs = spark.createDataFrame([(k, text, "en", len(text)) for k in range(4)] + [(9, "\n\n", "en", 2)], DOCS)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(0, text), (9, "\n\n")}


def test_a_whole_run_on_odd_rows_with_clashing_columns(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    names = ["score", "lang_pred", "dropped_lines", "row_key", "node", "component", "dropped_key", "LINE"]
    odd = docs.selectExpr("*", *[f"doc_id as `{name}`" for name in names])
    kept = odd
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, f"{data_dir}/odd").write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == odd.columns
    same = " and ".join(f"doc_id <=> `{name}`" for name in names)
    assert 0 < kept.count() == kept.where(same).count() < odd.count()
    assert corpus_pipeline.pack_sequences(spark, kept, "").where("length > 0").count() >= kept.count()


@pytest.mark.parametrize("job", ["subwords.encoded_documents", "packing.packed_documents", "language.document_languages",
                                 "collocations.document_collocations", "fill_in_middle.rearranged_documents"])
def test_executors_need_no_install(data_dir, tmp_path, job):
    """Only the process that plans the job can import the package."""
    import outletlens
    module, function = job.split(".")
    code = (f"import sys; sys.path.insert(0, {str(Path(outletlens.__file__).parents[1])!r})\n"
            f"from outletlens.llm import {module}\nfrom outletlens.session import build_session\n"
            f"print({module}.{function}(build_session('local[2]', shuffle_partitions=2), {data_dir + '/sf0.001'!r}).count())")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert ran.returncode == 0, ran.stderr[-2000:]
