"""Operators on texts against plain versions of the same rules, on small odd tables."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sensorflow.llm import jobs, licenses, line_dedup, lm, mixing, pii, simhash
from sensorflow.llm.text import lower_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups(nodes, linked):
    """The smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_words_are_read_alike(texts):
    assert [lower_words(x) for x in texts] == [[w.encode() for w in WORD.findall(lower(x))] for x in texts]


def test_full_sources_leave_their_share_to_others():
    assert mixing.targets([10, 100, 1000], [5, 2, 1], 3) == [30, 300, 780]
    assert mixing.targets([0, 8], [5, 2], 3) == [0, 8]
    assert mixing.targets([], [], 3) == []


def test_mix_takes_each_source_near_its_target(spark, docs, no_docs):
    plan = mixing.curriculum((5.0, 2.0, 1.0))
    rows = mixing.mix(docs, plan, 3).collect()
    assert len(rows) == docs.count() and rows[0]["row"]["word"] in ("w", None)
    size, goal, taken, largest = Counter(), {}, Counter(), Counter()
    for r in rows:
        source = r["row"]["source"]
        assert r["size"] == len(WORD.findall(r["row"]["text"] or ""))
        assert len(r["positions"]) <= 3 and all(0 <= p <= 1 for p in r["positions"])
        assert list(r["positions"]) == sorted(r["positions"])
        size[source] += r["size"]
        taken[source] += r["size"] * len(r["positions"])
        goal[source], largest[source] = r["target"], max(largest[source], r["size"])
    assert all(r["source_size"] == size[r["row"]["source"]] for r in rows)
    assert math.isclose(sum(goal.values()), sum(size.values()))
    assert all(abs(taken[s] - goal[s]) <= 2 * largest[s] for s in goal)
    again = mixing.mix(docs.repartition(7), plan, 3).collect()
    key = lambda r: (str(r["row"]["doc_id"]), r["positions"])
    assert sorted(map(key, again)) == sorted(map(key, rows))
    assert mixing.training_order(mixing.mix(docs, plan, 3)).count() == sum(len(r["positions"]) for r in rows)
    assert mixing.mix(no_docs, plan, 3).count() == 0


def test_documents_come_in_the_order_of_training(spark, tmp_path):
    rows = [(i, "abc"[i % 3], "word " * (1 + i % 7)) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.source_mix(spark, str(tmp_path)).collect()
    first = [r["positions"][0] if r["positions"] else math.inf for r in found]
    assert first == sorted(first) and first[0] < first[-1] and {r["doc_id"] for r in found} == set(range(600))


def test_license_names_stand_where_their_words_do(docs, no_docs, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for r in licenses.license_places(docs).where("doc_id is not null").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r["doc_id"]]))
        expected = sorted(
            (i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert r["n_words"] == len(words)
        assert [tuple(p) for p in r["places"] or []] == expected
    assert licenses.license_places(docs).count() == docs.count()
    assert licenses.license_places(no_docs).count() == 0


def test_changed_license_notice_is_found(spark):
    text = "x y Permission is hereby given, free of charge, to any other person obtaining a copy of this software and its associated documentation files z"
    docs = spark.createDataFrame([(1, text), (2, "permission to copy this software or its files is hereby not given")], "doc_id long, text string")
    found = {r["doc_id"]: r["notices"] for r in licenses.license_places(docs).collect()}
    assert [n["label"] for n in found[1]] == ["mit"] and not found[2]


def test_notices_that_follow_each_other_are_found(spark):
    notice = "this source code form is subject to the terms of the mozilla public license"
    texts = ["All rights reserved. All rights reserved.", "Some rights reserved. All rights reserved.", "All rights reserved. " * 5, f"{notice} {notice}", "Some rights reserved. " * 3]
    found = licenses.license_places(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    places = {r["doc_id"]: [(n["start"], n["label"], n["share"]) for n in r["notices"] or []] for r in found}
    label = "all-rights-reserved"
    assert places == {
        0: [(0, label, 1.0), (3, label, 1.0)], 1: [(3, label, 1.0)], 2: [(3 * i, label, 1.0) for i in range(5)],
        3: [(0, "mpl", 1.0), (14, "mpl", 1.0)], 4: [],
    }


def test_personal_data_patterns(spark, docs, no_docs):
    # Made-up addresses and numbers, some of them deliberately broken.
    texts = [
        "a.b@example.org, c@d and e@f@example.com; x@y.z.", "1.2.3.4.5.6.7.8 256.1.1.1 010.000.0255.1",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (202) 555-0143, +12 34", "é😀 k@example.org", None, "",
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.personal_data(table).collect():
        text = texts[r["doc_id"]] or ""
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert [tuple(s) for s in r["base"]] == expected
    assert pii.personal_data(docs).count() == docs.count()
    assert pii.personal_data(no_docs).count() == 0


def test_secrets_are_found_by_the_field_alone():
    text = 'the settings say token = "9b1c5e7a0f3d48826ab4" and nothing else of note'  # a made-up token
    (base, added), (_, none) = pii.find([text, "nothing of note stands in these few words ."])
    assert base == [] and none == []
    assert [(kind, text[start:end]) for kind, start, end in added] == [("secret", "9b1c5e7a0f3d48826ab4")]


def test_field_keeps_what_stands_beside_a_pattern():
    text = "write to anna@example.org kim(at)example.org soon"  # made-up addresses
    (base, added), = pii.find([text])
    told = lambda spans: [(kind, text[start:end]) for kind, start, end in spans]
    assert (told(base), told(added)) == ([("email", "anna@example.org")], [("email", "kim(at)example.org")])


def test_chunks_join_to_the_text_and_resist_shifts(texts):
    assert all("\n".join(line_dedup.chunks(x)) == (x or "") for x in texts)
    lines = [f"line {i}" for i in range(200)]
    whole, shifted = line_dedup.chunks("\n".join(lines)), line_dedup.chunks("\n".join(["new", *lines]))
    assert set(whole[1:]) <= set(shifted)


def test_repeated_passages_stay_in_the_first_document(spark, no_docs):
    rows = [(1, f"one\n{PASSAGE}\nfirst end"), (2, f"{PASSAGE}\nsecond"), (3, "clean text\nof its own"), (4, None), (5, PASSAGE), (None, f"none\n{PASSAGE}")]
    docs = spark.createDataFrame([(i, x, 7) for i, x in rows], "doc_id long, text string, removed int")
    left = {r["row"]["doc_id"]: (r["text"], r["removed"]) for r in line_dedup.without_repeated_passages(docs).collect()}
    assert left == {1: (rows[0][1], 0), 2: ("second", 1), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 1), None: ("none", 1)}
    assert line_dedup.without_repeated_passages(no_docs).count() == 0


def test_passages_of_short_lines_are_removed_whole(spark):
    rows = []
    for i in range(40):
        notice = [" ".join(f"n{i}x{k}x{j}" for j in range(10)) for k in range(6)]
        rows.append((i, "\n".join([f"head {i}", *notice, f"tail {i}"])))
        rows.append((i + 100, "\n".join([f"other {i}", *notice, f"end {i}"])))
    left = line_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in left.collect():
        i = r["row"]["doc_id"] - 100
        assert (r["text"], r["removed"]) == ((f"other {i}\nend {i}", 6) if i >= 0 else (r["row"]["text"], 0))


def test_repeated_lines_leave_one_whole_passage(spark):
    line = " ".join(f"again{i}" for i in range(10))
    left = line_dedup.without_repeated_passages(spark.createDataFrame([(1, "\n".join(["a", *[line] * 5, "b"]))], "doc_id long, text string"))
    assert line in left.first()["text"].split("\n")


def test_short_lines_stay_and_lines_without_spaces_go(spark):
    """Made-up code that shares closing brackets and rulers, and a long line of Chinese."""
    code = [f"int f{i}(int x{i}) {{\n    if (x{i}) {{\n        return {i};\n    }}\n  }}\n}}\n\n{'-' * 300}\n}}\n" for i in range(30)]
    chinese = "".join(chr(0x4E00 + i * 7 % 5000) for i in range(3000))
    rows = [*enumerate(code), (40, f"a\n{chinese}\nb"), (41, f"c\n{chinese}\nd")]
    left = line_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["row"]["doc_id"]: r["text"] for r in left.collect()} == dict(rows) | {41: "c\nd"}


def test_planted_passages_are_those_of_plain_comparison(spark):
    """Made-up lines; a line goes if it lies in a long enough passage that an earlier text, or place, has too."""
    rng = random.Random(9)
    line = lambda: " ".join(f"{rng.randrange(10**6):x}" for _ in range(rng.choice([0, 1, 2, 4, 9, 30])))
    planted = [[line() for _ in range(rng.randint(25, 60))] for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(planted) if rng.random() < 0.4 else [f"own {rng.random()} {line()}" for _ in range(rng.randint(1, 9))] for _ in range(5)]
        texts.append([x for i, part in enumerate(parts) for x in [f"{rng.random()}", *part]])
    earlier, want = set(), {}
    for i, lines in enumerate(texts):
        kept = []
        for x in lines:
            if x not in earlier or not x:
                kept.append(x)
            earlier.add(x)
        want[i] = [x for x in kept if x]
    left = line_dedup.without_repeated_passages(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").repartition(5))
    short = {x for p in planted for x in p if len(x) < 4}
    for r in left.collect():
        assert [x for x in r["text"].split("\n") if x and x not in short] == [x for x in want[r["row"]["doc_id"]] if x not in short]


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, no_docs, texts):
    prints = {i: plain_fingerprint(x) for i, x in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = groups(prints, near)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        i = 4 if r["doc_id"] is None else r["doc_id"]
        assert (r["print"] % 2**64, r["component_id"]) == (prints[i], root[i])
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_fingerprints_are_all_linked(spark):
    # A dense ball around one fingerprint, and others at 3 bits and more from it.
    centre = 0x0123456789ABCDEF
    prints = sorted({centre ^ 1 << a ^ 1 << b for a in range(0, 62, 5) for b in range(0, 62, 7)} | {centre ^ 7 << 40, 5, 6, 1 << 62})
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    table = spark.createDataFrame([(x,) for x in prints], "print long")
    found = [(r["a"], r["b"]) for r in simhash.fingerprint_links(table, 2).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in found)
    assert groups(prints, found) == groups(prints, near)


def test_language_model_scores(docs, no_docs, texts):
    held_out = F.col("doc_id") % 5 == 0
    rows = lm.score_documents(docs, held_out).collect()
    assert len(rows) == docs.count()
    tokens = lambda x: [*WORD.findall(lower(x)), None]
    train = [texts[4] if r["doc_id"] is None else texts[r["doc_id"]] for r in rows if not r["held_out"]]
    counts = Counter(t for x in train for t in tokens(x))
    total, known = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens(texts[4 if r["doc_id"] is None else r["doc_id"]])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (known + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] <= 0 and math.isfinite(r["score"])
    assert lm.score_documents(no_docs, held_out).count() == 0


def test_language_model_learns_word_order(spark):
    rows = [(i, "red fox runs far away " * (1 + i % 3)) for i in range(60)]
    scored = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 6 == 0)
    assert all(r["score"] > 0.5 * r["base_score"] for r in scored.where("held_out").collect())


def test_language_model_tells_rare_words_apart(spark):
    # Made-up words: each occurs too rarely to matter to counts of single tokens, but always in the same company.
    rows = [(i, f"left{i % 40} right{i % 40} then " * 3) for i in range(400)] + [(1000, "left7 right7 then"), (1001, "left7 right8 then")]
    scored = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000)
    got = {r["doc_id"]: r for r in scored.where("held_out").collect()}
    assert math.isclose(got[1000]["base_score"], got[1001]["base_score"])
    assert got[1000]["score"] > got[1001]["score"] + 0.5


def test_language_model_is_a_distribution_that_grows_with_the_vocabulary(spark):
    counts = lambda n: spark.range(n).select(F.concat(F.lit("w"), "id").cast("binary").alias("word"), (F.col("id") + 1).alias("count"))
    small, large = lm.untrained(counts(200)), lm.untrained(counts(100_000))
    assert len(small.log_masses) < len(large.log_masses) and len(small.weights) < len(large.weights)
    trained = lm.fit(spark.createDataFrame([("w1 w2 w3 " * 9,), (None,), ("",)], "text string"), small)
    # After w1 and w2: the words of a class share its probability, so one hash for each class covers all words.
    classes = np.arange(len(trained.log_masses), dtype=np.uint64)
    words = np.column_stack([np.full_like(classes, crc32(b"w1")), np.full_like(classes, crc32(b"w2")), classes]).ravel()
    found = trained.log10(words, np.arange(3, len(words) + 1, 3))[2::3] + trained.log_masses / np.log(10)
    assert math.isclose((10**found).sum(), 1, rel_tol=1e-3)
    w3 = crc32(b"w3") % len(classes)
    assert found[w3] > np.log10(np.exp(small.log_masses[w3]) / np.exp(small.log_masses).sum()) + 0.3


def test_class_counts_come_in_blocks(spark):
    words = [f"w{i}".encode() for i in range(9000)]
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word binary, count long")
    for classes in (16, 1 << 16):
        want = np.full(classes, lm.PRIOR)
        for i, w in enumerate(words):
            want[crc32(w) % classes] += i + lm.PRIOR
        assert np.allclose(lm._class_masses(counts, classes), want)
