"""Language, toxicity, domain scores and personal data: held-out accuracy and hand-made cases."""

import math
import random
import re
from collections import Counter

import corpus
import pyarrow as pa
import pytest

from ledgerlens.llm import bundles, language, personal_data, toxicity
from ledgerlens.llm.domain_scoring import cross_entropy_difference

# Invented languages: syllables that differ between codes, and overlap within a family.
SYLLABLES = {"en": "th er wh ing sh", "de": "sch er ung ch ein", "fr": "eau que tion oi ê", "es": "ción que ado ll ñ"}


def invented(code: str, seed: int, toxic: bool = False, count: int = 60) -> str:
    pick = random.Random(f"{code}{seed}")
    row = ["".join(pick.choices(SYLLABLES[code].split(), k=pick.randint(1, 4))) for _ in range(count)]
    if toxic:  # an invented insult, with endings
        row[pick.randrange(count)] = "grobnak" + pick.choice(["", "ish", "el"])
    return " ".join(row)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, invented(code, i, toxic=i % 3 == 0), code, int(i % 3 == 0))
        for i, code in enumerate(code for _ in range(150) for code in SYLLABLES)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4).cache()


@pytest.fixture(scope="module")
def languages(labelled):
    return language.train(labelled.where("doc_id % 5 != 0"))


def test_languages_held_out(spark, labelled, languages):
    held = labelled.where("doc_id % 5 = 0")
    found = corpus.by_id(language.identify(held, languages))
    truth = corpus.by_id(held)
    assert sum(found[i].lang_pred == truth[i].lang for i in truth) >= 0.97 * len(truth)
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = corpus.by_id(language.identify(corpus.documents(spark), languages))
    silent = [i for i, t in enumerate(corpus.texts()) if not any(c.isalpha() for c in t or "")]
    assert [i for i, r in odd.items() if r.lang_pred == "und"] and all(odd[i].lang_pred == "und" for i in silent)
    kept = language.keep_identified(corpus.documents(spark), languages)
    assert kept.count() == len(odd) - len(silent) and kept.columns == corpus.documents(spark).columns
    untrained = language.train(labelled.where("false"))
    assert {r.lang_pred for r in language.identify(labelled.limit(5), untrained).collect()} == {"und"}


def test_toxicity_held_out(spark, labelled, languages):
    training = labelled.where("doc_id % 5 != 0").drop("toxic")
    model = toxicity.train(training, labelled.select("doc_id", "toxic"), languages)
    held = labelled.where("doc_id % 5 = 0")
    found, truth = corpus.by_id(toxicity.score(held, model)), corpus.by_id(held)
    assert sum((found[i].score >= 0.5) == (truth[i].toxic == 1) for i in truth) >= 0.9 * len(truth)
    odd = toxicity.score(corpus.documents(spark), model).collect()
    assert len(odd) == len(corpus.texts()) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score(labelled.where("false"), model).count() == 0


def test_toxicity_thresholds_use_all_labels(spark, monkeypatch, labelled, languages):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 60)
    monkeypatch.setattr(toxicity, "SAMPLE_TEXT_BYTES", 2_000)
    docs = labelled.selectExpr("doc_id", "if(lang = 'es', repeat(text || ' ', 20), text) text")  # too long to train on
    model = toxicity.train(docs, labelled.select("doc_id", "toxic"), languages)
    assert set(model.thresholds) == set(SYLLABLES)


def test_domain_scores_prefer_the_target(spark, labelled):
    docs = labelled.select("doc_id", "text").union(corpus.documents(spark).selectExpr("doc_id + 10000", "text"))
    target = labelled.where("lang = 'fr' and doc_id % 2 = 0 or lang = 'fr' and doc_id % 5 != 0").select("doc_id")
    found, truth = corpus.by_id(cross_entropy_difference(docs, target)), corpus.by_id(labelled)
    mean = {c: sum(found[i].score for i in truth if truth[i].lang == c) / 150 for c in SYLLABLES}
    assert min(mean, key=mean.get) == "fr" and mean["fr"] < mean["en"] - 0.3
    assert found[10000].score == 0 and found[10000].n_words == 0
    assert cross_entropy_difference(docs.where("false"), target).count() == 0


def test_domain_scores_count_every_word_by_itself(spark, monkeypatch):
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 50_000)
    monkeypatch.setattr(bundles, "RANGE_BYTES", 100_000)
    texts = corpus.texts() + [" ".join(f"w{n * n % 90_001}" for n in range(at, at + 9_000)) for at in range(0, 90_000, 9_000)]
    target = {5, 9, 10, 16, 20, 21, 22}
    chosen = spark.createDataFrame([(i,) for i in target], "doc_id long")
    found = corpus.by_id(cross_entropy_difference(corpus.documents(spark, texts), chosen))
    rows = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or "")) for t in texts]
    pairs = [[*zip([None, *row], row)] for row in rows]
    vocabulary = len({w for row in rows for w in row})
    assert vocabulary > 40_000
    for name, members in (("target_loss", target), ("background_loss", range(len(rows)))):
        words = Counter(w for i in members for w in rows[i])
        both = Counter(p for i in members for p in pairs[i])
        words_in_all, openings = words.total(), sum(bool(rows[i]) for i in members)
        for i, row in enumerate(rows):
            own, own_both = (Counter(row), Counter(pairs[i])) if i in members else (Counter(), Counter())
            loss, own_words = 0.0, own.total()
            for before, word in pairs[i]:
                prior = (words[word] - own[word] + 0.5) / (words_in_all - own_words + 0.5 * vocabulary)
                context = words[before] - own[before] if before else openings - bool(own)
                loss -= math.log((both[before, word] - own_both[before, word] + 20 * prior) / (context + 20))
            assert found[i][name] == pytest.approx(loss / max(1, len(row)), rel=1e-9)


def test_personal_data(spark):
    # Made-up addresses, numbers and a published sample account; none belongs to anyone.
    texts = [
        "mail é me.x@site.example.org, or +1 (202) 555-0143.",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112; host 10.0.0.255 not 10.0.0.256",
        "IBAN DE89 3704 0044 0532 0130 00 and ssn 123-45-6789, lot 123-45-6789x",
        "a@b @c.d e@f.g@h.i", "1.2.3.4.5.6.7.8", None, "", "7" * 200_000 + "@", "a" * 200_000,
    ]
    found = corpus.by_id(personal_data.find_personal_data(corpus.documents(spark, texts)))
    spans = {i: [(s.kind, (texts[i] or "")[s.start : s.end]) for s in r.spans] for i, r in found.items()}
    assert spans[0] == [("email", "me.x@site.example.org"), ("phone", "+1 (202) 555-0143")]
    assert spans[1] == [("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert ("iban", "DE89 3704 0044 0532 0130 00") in spans[2] and ("national_number", "123-45-6789") in spans[2]
    assert spans[3] == [("email", "e@f.g")] and spans[4] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert not any(spans[i] for i in range(5, 9))
    masked = corpus.by_id(personal_data.mask_personal_data(corpus.documents(spark, texts)))
    assert masked[0].text == "mail é <email>, or <phone>." and masked[5].text is None and masked[8].text == texts[8]
    assert personal_data.find_personal_data(corpus.documents(spark).where("false")).count() == 0


@pytest.mark.parametrize(
    "text, accounts",
    [  # Published sample accounts.
        ("IBAN AT61 1904 3002 3457 3201 BIC ABC", ["AT61 1904 3002 3457 3201"]),
        ("BE68 5390 0754 7034 VAT", ["BE68 5390 0754 7034"]),
        ("BE68 5390 0754 7034 AT61 1904 3002 3457 3201", ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"]),
        ("AB12 CDEF GHIJ DE89370400440532013000, DE89370400440532013001", ["DE89370400440532013000"]),
    ],
)
def test_accounts_end_before_the_next_word(text, accounts):
    assert [text[start:end] for kind, start, end, _ in personal_data.spans_of(text) if kind == "iban"] == accounts
    assert not any(account in personal_data.masked(text) for account in accounts)


def test_base_spans_are_those_of_their_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    valid = {
        "email": lambda found: True,
        "ip": lambda found: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda found: 13 <= len(re.sub("[ -]", "", found)) <= 19 and personal_data.luhn(re.sub("[ -]", "", found)),
        "phone": lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15,
    }
    pick, seen = random.Random(4), set()
    for n in range(20_000):
        text = "".join(pick.choices(["a@.-+ é(0192", "0123456789 -", "+12 3().-", "12.5.3"][n % 4], k=30))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])]
        assert [s[:3] for s in personal_data.spans_of(text) if s[0] in patterns] == expected
        seen |= {kind for kind, _, _ in expected}
    assert seen == set(patterns)
