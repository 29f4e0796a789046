"""Fill-in-the-middle examples against a plain version."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm.infilling import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, rearranged, restored


def test_boundary_set_selects_from_every_kind_of_container():
    rng = np.random.default_rng(2)
    parts = [np.array([3, 70, 65_535]), np.arange(100, 60_000), np.flatnonzero(rng.random(65_536) < 0.4), np.array([0])]
    positions = np.concatenate([part + (k << 16) for k, part in zip((0, 1, 4, 9), parts, strict=True)])
    found = BoundarySet(positions)
    assert [type(c) for c in found.containers] == [ArrayContainer, RunContainer, BitmapContainer, ArrayContainer]
    numbers = rng.permutation(len(positions))
    assert (found.select(numbers) == positions[numbers]).all()


def test_texts_are_cut_and_restored(spark):
    # Made-up texts, among them markers, empty lines, several alphabets and a very long one.
    texts = [None, "", "\n", "one line", "a\n\nb\nc", "ends\n", "ünï\ncödé\n\n𝄞𝄞\n東京", "with <S> in it\nx", "<P", "x<\nS>\n<\n"]
    texts += [f"first {i}\n" + "line <\n" * i + "last" for i in range(60)] + ["\n" * 100_000, "word word\n" * 50_000]
    rows = [(i, t, "draw", "cut") for i, t in enumerate(texts)] + [(5, texts[5], None, None), (None, "a\nb", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, draw string, cut string")
    made = rearranged(docs)
    assert made.columns == [*docs.columns, "infilling"]
    forms = set()
    for r in made.withColumn("back", restored(F.col("infilling.output"), F.col("infilling.form"))).collect():
        text, out = r.text or "", r.infilling
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        if not text or re.search("<[PSM]>", text):
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (out.n, *out[1:]) == (len(lines), *expected) and r.back == text
        forms.add(out.form)
    assert forms == {"plain", "psm", "spm"}
    assert rearranged(docs, rate=0).where("infilling.form <> 'plain'").isEmpty() and rearranged(docs.limit(0)).isEmpty()
