"""Finding license notices in texts by votes of word pairs for diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sensorflow.llm.text import lower_ascii
from sensorflow.session import pin

#: Words are runs of small letters, digits and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names of licenses; every place where the words stand consecutively counts.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Longer notices, found also where words are changed, missing or added.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "all rights reserved": "all-rights-reserved",
}

#: Pairs of a notice with fewer letters ("of the") stand everywhere and have no vote.
TELLING = 8
#: Diagonals this near to the one before belong to the same place, with words added or missing between.
SHIFT = 3


def _spans(parts: Column, least_share: float, pairs: Column, longest: Column, length: Column) -> Column:
    """Places (start, last, votes) in a chain of neighbouring diagonals that is too long for one.

    From the first vote of each diagonal on, the diagonals that end within ``longest`` words are added
    up.  Of places that overlap, the one with more votes stays.
    """

    def place(x: Column, i: Column) -> Column:
        near = F.slice(parts, F.greatest(i + 1 - length, F.lit(1)), 4 * length)
        inside = F.filter(near, lambda y: (y["first"] >= x["first"]) & (y["last"] - x["first"] + 2 <= longest))
        votes = F.aggregate(inside, F.lit(0).cast("long"), lambda n, y: n + y["votes"])
        return F.struct(x["first"].alias("start"), F.array_max(F.transform(inside, lambda y: y["last"])).alias("last"), votes.alias("votes"))

    def add(kept: Column, x: Column) -> Column:
        before = F.get(kept, F.size(kept) - 1)
        return (
            F.when((F.size(kept) == 0) | (x["start"] > before["last"]), F.concat(kept, F.array(x)))
            .when(x["votes"] > before["votes"], F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(x)))
            .otherwise(kept)
        )

    places = F.array_sort(F.filter(F.transform(parts, place), lambda x: x["votes"] / pairs >= least_share))
    return F.aggregate(places, F.array().cast("array<struct<start: int, last: int, votes: bigint>>"), add)


def license_places(docs: DataFrame, notices: dict[str, str] = NOTICES, least_share: float = 0.7) -> DataFrame:
    """Each document with the license names and notices in it, by diagonal voting.

    All pairs of consecutive words of all texts are joined by hash to their positions in the names
    and notices, and compared word by word.  A match votes for its diagonal: its place in the text
    less that in the notice.  A name stands where all its pairs vote for one diagonal.  Votes of
    neighbouring diagonals are added up; a notice is found wherever they come to ``least_share`` of its
    pairs within a span of at most one and a half times its length, also if notices follow each other.

    Returns ``doc_id``, ``n_words``, ``places`` (start, label of every name, by start) and ``notices``
    (start, label, share of votes).  Null texts count as empty.  Every row is kept; rows that are
    equal in id and text get equal results.  The notices are a fixed list, so they are broadcast.
    """
    rows = []
    for template, (phrase, label) in enumerate([*NAMES.items(), *notices.items()]):
        words = phrase.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if template < len(NAMES) or len(a + b) >= TELLING]
        rows += [(template, label, template < len(NAMES), len(words), len(pairs), *p) for p in pairs]
    known = docs.sparkSession.createDataFrame(rows, "template int, label string, name boolean, length int, pairs int, at int, a string, b string")
    known = F.broadcast(known.withColumn("hash", F.xxhash64("a", "b")))

    lower = lower_ascii(F.col("text"))
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    words = docs.select(*key, F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"))
    pairs = words.select("*", F.posexplode(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))).alias("place", "pair"))
    same = (F.col("pair") == F.col("hash")) & (F.get("words", F.col("place")) == F.col("a")) & (F.get("words", F.col("place") + 1) == F.col("b"))
    template = ["doc_id", "text_hash", "template", "label", "name", "length", "pairs"]
    votes = pairs.join(known, same).select(*template, "place", (F.col("place") - F.col("at")).alias("diagonal")).distinct()
    diagonals = votes.groupBy(*template, "diagonal").agg(F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    diagonals = pin(diagonals)  # few rows, used for names and for notices

    names = diagonals.where("name and votes = pairs").select("doc_id", "text_hash", F.col("diagonal").alias("start"), "label", F.lit(None).cast("double").alias("share"))
    line = W.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SHIFT, F.lit(True)).cast("int")
    merged = (
        diagonals.where("not name").withColumn("apart", apart).withColumn("place", F.sum("apart").over(line))
        .groupBy(*template, "place").agg(
            F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("last").alias("last"),
            F.array_sort(F.collect_list(F.struct("diagonal", "first", "last", "votes"))).alias("parts"),
        )
        .where(F.col("votes") / F.col("pairs") >= least_share)
    )
    longest = 1.5 * F.col("length")
    whole = F.array(F.struct("start", "last", "votes"))
    split = _spans(F.col("parts"), least_share, F.col("pairs"), longest, F.col("length"))
    merged = (
        merged.select("doc_id", "text_hash", "label", "pairs", F.explode(F.when(F.col("last") - F.col("start") + 2 <= longest, whole).otherwise(split)).alias("span"))
        .select("doc_id", "text_hash", F.col("span.start"), "label", F.least(F.col("span.votes") / F.col("pairs"), F.lit(1.0)).alias("share"))
    )
    found = names.union(merged).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.array_sort(F.collect_list(F.when(F.col("share").isNull(), F.struct("start", "label")))).alias("places"),
        F.array_sort(F.collect_list(F.when(F.col("share").isNotNull(), F.struct("start", "label", "share")))).alias("notices"),
    )
    counted = docs.select(*key, F.regexp_count(lower, F.lit(WORD)).cast("long").alias("n_words"))
    here = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text"))
    return counted.join(found, here, "left").select("doc_id", "n_words", "places", "notices")
