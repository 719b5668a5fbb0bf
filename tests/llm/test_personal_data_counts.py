"""Counts and digests per document, on made-up addresses and numbers."""

import hashlib

from eventide.llm.personal_data import document_personal_data


def test_each_kind_is_counted_for_itself(spark, tmp_path):
    texts = ["a@b.cd, 10.0.0.1 and 10.0.0.2", "+49 30 1234 5678", "4111 1111 1111 1111 x@y.zz q@w.ee", None, "nothing"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert [tuple(rows[i])[1:5] for i in range(5)] == [(1, 2, 0, 0), (0, 0, 0, 1), (2, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert rows[0].base_sha256 == hashlib.sha256(b"email:0:6,ip:8:16,ip:21:29").hexdigest()
