import random
import re

from tidemark.llm.secret_scan import RULES, compile_rules, document_secrets, find_secrets, mask_secrets

# All credentials below are made up for these tests.
PARTS = ["token", "TOKEN", "secret", "api_key", "apikey", "=", ": ", '"', "'", " ", "AKIA", "AKIAABCD1234EFGH", "0a" * 16]
PARTS += ["deadbeef", "é", "\n", "x", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9, "eyJh", ".", "xoxb-1234567890-abc"]


def expected(text):
    found = []
    for i, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text or ""):
            if len(match[rule.group]) >= rule.least:
                found.append((match.start(), i, rule.kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def random_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_automaton_reports_the_triggers_that_occur():
    automaton = compile_rules([rule.trigger for rule in RULES])
    for text in random_texts(3000):
        bits = sum(1 << i for i, rule in enumerate(RULES) if re.search(rule.trigger, text))
        assert automaton.scan(text.encode()) == bits


def test_spans_equal_each_rule_run_alone(spark):
    texts = [None, "", "token=short", "token = '" + "k" * 100_000 + "'", *random_texts(2000)]
    df = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    for row in find_secrets(df).collect():
        assert [tuple(s) for s in row.secrets] == expected(row.text)
    assert find_secrets(df.limit(0)).count() == 0


def test_masking_removes_every_secret_and_nothing_else(spark):
    text = 'é say "api_key": "abcdefgh12" and ' + "0123456789abcdef" * 2 + " end"
    df = spark.createDataFrame([(1, text), (2, "clean text"), (3, None), (4, "token=" + "ab" * 20 + " tail")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_secrets(df).collect()}
    assert masked == {1: 'é say "[assign]" and [hex] end', 2: "clean text", 3: None, 4: "[assign] tail"}


def test_document_digest_of_a_clean_text_is_that_of_nothing(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "token=abcdefgh")], "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert rows[1].base_sha256.startswith("e3b0c442") and rows[1].spans == ""
    assert (rows[2].n_assign, rows[2].n_hex, rows[2].spans) == (1, 0, "assign:0:14")
