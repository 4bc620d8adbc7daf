import hashlib
import random

from pyspark.sql import functions as F

from sensorflow.llm import infilling, jobs


def plain_output(doc_id, text):
    """The same documents cut and joined as whole strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return ("spm", suffix + prefix + middle) if h[3] % 100 < 20 else ("psm", prefix + suffix + middle)


def test_outputs_are_those_of_plain_strings_and_restore_exactly(docs):
    marked = docs.withColumn("text", F.when(F.col("doc_id") == 7, F.concat("text", F.lit("<M>"))).otherwise(F.col("text")))
    moved = infilling.fill_in_middle(marked)
    found = moved.select("row.doc_id", "row.text", "form", "output", infilling.restore("output", "form").alias("back")).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r["form"], r["output"]) == plain_output(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_every_cut_of_odd_texts_restores(monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK", 3)
    rng = random.Random(2)
    for text in ["a", "é😀", "<P", "P><S", "日本\x00語<M <", "".join(rng.choices("<PSM>é", k=9)).replace("<", "< ")]:
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                for form in ("psm", "spm"):
                    parts = ("<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b])
                    output = infilling.rearranged(text, form, a, b)
                    assert output == "".join(parts[i] for i in ((0, 1, 2) if form == "psm" else (1, 0, 2)))
                    assert infilling.restored(output, form) == text


def test_no_documents_and_report(spark, no_docs, docs, tmp_path):
    assert infilling.fill_in_middle(no_docs).collect() == []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in jobs.middles_moved(spark, str(tmp_path)).collect():
        text = texts[r["doc_id"]] or ""
        form, output = plain_output(r["doc_id"], text)
        assert (r["n"], r["form"], r["output_sha256"], r["restored_sha256"]) == (len(text), form, sha(output), sha(text))
        assert (r["prefix_chars"] is None) == (r["middle_chars"] is None) == (form == "plain")
        if form != "plain":
            first = r["prefix_chars"]
            assert f"<M>{text[first : first + r['middle_chars']]}" in output
