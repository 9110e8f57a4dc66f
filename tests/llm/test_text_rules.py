"""Secret scans, quality measures and URL filters against direct computations on small texts."""

import datetime as dt
import random
import re
from collections import Counter

from eventlake.llm import divergence, secret_scan
from eventlake.llm.url_filters import filter_urls

# All credentials here are made up for the test.
HEX = "0123456789abcdef01"
TEXTS = [
    None, "", "nothing to see", f"token = \"{HEX}\" é漢 {HEX}", "secret: token=\"abcdefghijklmnop\"", "password=short PASSWORD=long-enough-123",
    "AKIA" + "B" * 13 + " AKIA" + "C" * 14, "api_key: " + "x" * 20 + " apikey='" + "y" * 12, "gh" + "p_" + "Z" * 36 + " abcdef0123456789" * 3,
    "passwd token secret akia", "x" * 200_000 + " token=" + "q" * 15, f"token={HEX}",
]


def _direct(text):
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_secrets_match_a_direct_search(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "kept"), (None, TEXTS[3], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    scanned = secret_scan.scan_secrets(docs)
    out = scanned.collect()
    assert len(out) == len(rows)
    for r in out:
        assert [(s.start, s.rank, s.end) for s in r.secrets if s.rank < 3] == _direct(r.text or "")
    assert any(s.kind == "forge" for r in out for s in r.secrets)
    masked = {r.doc_id: r.text for r in secret_scan.redact(scanned).collect()}
    assert masked[3] == "[SECRET]\" é漢 [SECRET]" and masked[2] == TEXTS[2] and masked[None] == masked[3]
    assert secret_scan.scan_secrets(docs.filter("false")).count() == 0


def test_trigram_queries_hold_for_every_match():
    matches = {"assign": "API_KEY = abcdefghijklmn", "access": "AKIA" + "Q" * 14, "chat": "xoxb-" + "1" * 12,
               "private_key": "-----BEGIN RSA PRIVATE KEY-----"}
    for rule in secret_scan.RULES:
        query = secret_scan.trigram_query(rule.pattern)
        if rule.kind in matches:
            low = matches[rule.kind].lower()
            assert re.search(rule.pattern, matches[rule.kind]) and any(all(t in low for t in option) for option in query)
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []
    assert secret_scan.trigram_query("(abc|de)x*") == []
    assert secret_scan.trigram_query("(abcd)?wxyz") == [frozenset({"abc", "bcd", "cdw", "dwx", "wxy", "xyz"}), frozenset({"wxy", "xyz"})]


def _counts(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_divergence(spark):
    plain = ["the cat and the dog sat in the sun by the sea and it was good for all of them " * 5 + str(i) for i in range(40)]
    odd = [None, "", "a b c d e a b c d e\na b c d e", "x\x0by\x1cz w é漢", "#|# \n#|#\n \n#|#", "one\ttwo " * 300, "THE!! CAT!! ## && " * 40]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + odd)] + [(99, "hi", None), (99, "hi", None)], "doc_id long, text string, lang string")
    rows = divergence.compare_to_language(docs).collect()
    texts = dict(enumerate(plain + odd)) | {99: "hi"}
    assert len(rows) == len(plain + odd) + 2
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id] or "")
    assert {r.doc_id for r in rows if r.diverges} == {45, 46}
    assert divergence.compare_to_language(docs.filter("false")).count() == 0


SENTENCES = {
    "en": """The ferry leaves the harbour at seven and comes back before it is dark.
        My sister has kept bees in the old orchard since the spring of last year.
        There is a small bakery on the corner that sells bread with walnuts in it.
        We walked to the top of the hill and looked at the lights of the town.
        The teacher asked the children to draw a map of the way to school.
        It was raining, so the concert in the park was moved to the town hall.
        He repaired the clock for a neighbour and was paid with a basket of apples.
        A letter from the library said that the books are due on Friday.""",
    "de": """Die Fähre legt um sieben Uhr ab und kommt vor der Dunkelheit zurück.
        Meine Schwester hält seit dem Frühling in dem alten Obstgarten Bienen.
        An der Ecke ist eine kleine Bäckerei, die Brot mit Nüssen verkauft.
        Wir gingen auf den Hügel und sahen die Lichter der Stadt.
        Die Lehrerin bat die Kinder, den Weg zu der Schule auf eine Karte zu zeichnen.
        Es regnete, und das Konzert in dem Park wurde in das Rathaus verlegt.
        Er reparierte die Uhr für den Nachbarn und bekam einen Korb mit Äpfeln.
        In dem Brief der Bücherei steht, dass die Bücher am Freitag fällig sind.""",
}


def test_real_sentences_under_a_wrong_language_diverge(spark):
    draw = random.Random(1)
    rows = []
    for lang, other in (("en", "de"), ("de", "en")):
        lines = [x.strip() for x in SENTENCES[lang].split("\n")]
        for i in range(40):
            rows.append((len(rows), " ".join(draw.sample(lines, 8)[:7]), other if i < 2 else lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id for r in divergence.compare_to_language(docs).collect() if r.diverges}
    assert found == {0, 1, 40, 41}


def test_list_entries_apply_while_they_are_active(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = [("a", "Bad.example", "block", day(5)), ("a", "bad.example", "remove", day(10)), ("a", "bad.example", "block", day(20)),
               ("b", "bad.example/fine/", "allow", day(1)), ("c", None, "block", day(1)), ("c", "evil.example", "block", None)]
    captures = [
        (1, "http://bad.example/x", day(4), False), (2, "http://bad.example/x", day(5), True), (3, "https://user@www.BAD.example:80/?q", day(9), True),
        (4, "http://bad.example/x", day(10), False), (5, "http://bad.example", day(25), True), (6, "http://bad.example/fine/page?x", day(25), False),
        (7, "http://notbad.example/", day(25), False), (8, None, day(25), False), (9, "http://bad.example/", None, False),
        (10, "no url", day(25), False), (5, "http://bad.example", day(25), True), (11, "http://www.bad.example/fine/page", day(25), True),
    ]
    table = spark.createDataFrame([(i, u, t, "clash") for i, u, t, _ in captures], "page_id long, url string, fetched_at timestamp, entry string")
    lists = spark.createDataFrame(entries, "list_name string, entry string, action string, changed_at timestamp")
    out = filter_urls(table, lists)
    assert sorted((r.page_id, r.blocked) for r in out.collect()) == sorted((i, b) for i, _, _, b in captures)
    assert filter_urls(table, lists.filter("false")).filter("blocked").count() == 0
