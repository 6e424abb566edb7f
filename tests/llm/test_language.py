"""Language profiles against a plain count, and on texts that were not learned from."""

import random
import unicodedata
from collections import Counter

from tallyflow.llm import language
from tallyflow.llm.language import Profiles, learn_profiles, letter_groups, predict_language

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred string, __row string"
SYLLABLES = {"aa": "ka lo mi tu ren sa", "bb": "sch ung ein ver ich lo", "日": "日 本 語 の は を"}


def _made_up(rng, lang, words):
    """Words of a made-up language."""
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, range(len(parts), 0, -1), k=rng.randint(1, 4)))
                    for _ in range(words))


def _plain_groups(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower())
    line = " " + " ".join(kept.split(" ")).strip() + " "
    while "  " in line:
        line = line.replace("  ", " ")
    if not any(unicodedata.category(c)[0] == "L" for c in line):
        return {}
    found = Counter(line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1))
    del found[" "]
    return {sum(ord(c) << 21 * k for k, c in enumerate(reversed(g))): n for g, n in found.items()}


def test_groups_match_a_plain_count(monkeypatch):
    texts = ["Ab,  cÉ-d!", "a", " x y\n", "1 2", "", None, "हिन्दी में", "𝒳y" * 3, "...ab"]
    for piece in (1 << 20, 3, 5):
        monkeypatch.setattr(language, "PIECE", piece)
        for text in texts:
            groups, counts = letter_groups(text)
            assert dict(zip(groups.tolist(), counts.tolist())) == _plain_groups(text or ""), (text, piece)


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, _made_up(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    frame = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    profiles = learn_profiles(frame.where("doc_id < 90"))
    assert profiles.languages == sorted(SYLLABLES)
    odd = [(1000, None, None), (1001, "", "aa"), (1002, "12 + 3 = ?", "aa"), (None, "kalo mitu", None),
           (0, rows[0][1], None), (0, rows[0][1], None), (1003, "ka " * 500_000, None), (1004, "жы", None)]
    docs = frame.where("doc_id >= 90").union(
        spark.createDataFrame([(*r, None, None, None) for r in odd], SCHEMA))
    found = predict_language(docs, profiles)
    assert found.columns == frame.columns
    got = found.collect()
    assert len(got) == 98 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang == r.lang_pred for r in got if 90 <= (r.doc_id or 0) < 1000) == 90
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert by_id[None].lang_pred == by_id[1003].lang_pred == "aa"


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], SCHEMA)
    profiles = learn_profiles(empty)
    assert predict_language(empty, profiles).count() == 0
    [row] = predict_language(spark.createDataFrame([(1, "ab", *[None] * 4)], SCHEMA), profiles).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_distance_counts_places():
    profiles = Profiles.of({"x": [97, 98], "y": [98, 99]}, size=4)
    # 'b a' has the groups b, a and longer ones; only single letters are in the profiles.
    name, score = profiles.language("aab")
    assert name == "x" and 0 < score < 1
