"""Format rules against plain searches, and literals that reach sensitive names. All credentials are made up for the test."""

import random
import re
import time

from ticketlake.llm.secrets import find_secrets, scan_secrets

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain(text):
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_format_rules_stay_whatever_else_is_found():
    rng = random.Random(9)
    parts = ["PassWord", "token", "API_key", "secret", "=", ":", " ", '"', "'", "abc123", "AKIA" + "Z9" * 8, "0f" * 12, "é", "\n", "pwd", "x", "Key", "Key", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert [s for s in find_secrets(text) if s[0] != "literal"] == plain(text), repr(text)


def test_constants_reach_sensitive_names():
    text = 'A = "hG7/kk29_sLqP0x"\nplain = "hello there"\ndb_pwd = A\nauth_key: Zx81-kfQ02mmVtr7\ncolour = "Qw9/kk29_sLqP0x"\n'
    found = {text[a:b] for kind, a, b in find_secrets(text) if kind == "literal"}
    assert found == {"hG7/kk29_sLqP0x", "Zx81-kfQ02mmVtr7"}


def literals(text):
    return [text[a:b] for kind, a, b in find_secrets(text) if kind == "literal"]


def test_literals_with_escapes_lines_and_any_length():
    rng = random.Random(3)
    lines = ["".join(rng.choice("ABCDEFGHabcdefgh01234567+/") for _ in range(64)) for _ in range(100)]
    for join in ("\\n", "\n"):
        block = join.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
        for quote in ('"', "'", "`", '"""'):
            assert literals(f'{{"type": "x", "private_key": {quote}{block}{quote}, "z": "1"}}') == [block]
    indented = "\n\n    ".join(lines)
    assert literals(f"a:\n  private_key: |\n    {indented}\n  other: 1\n") == [indented]
    assert literals(r'db_pwd = "aX9\\kq77"') == [r"aX9\\kq77"]
    assert literals(r'db_pwd = "aX9\"kq77"') == [r"aX9\"kq77"]
    assert literals("db_pwd = " + "".join(lines)) == ["".join(lines)]
    assert literals("the pwd: 'tis a long story,\ntold by many\ndb_pwd = 'aX9-kq77'") == ["aX9-kq77"]
    assert literals('passphrase_hint = "The name of your first school, in lower case."') == []


def test_time_is_linear_in_open_quotes_and_blocks():
    began = time.process_time()
    for part in ("a='", 'a="\n', "a=" + "'" * 3, "a: |\n ", "a=\\", "a: |\n\n\n"):
        find_secrets(part * 100_000)
    find_secrets("".join(" " * k + "a: |\n" for k in range(1000)) + "\n" * 500_000)
    assert time.process_time() - began < 20


def test_odd_rows(spark):
    rows = [(1, None, "a"), (None, "", "b"), (2, "x é token = 'abcdef12'", "c"), (2, "x é token = 'abcdef12'", "c"), (3, "a=b " * 50000, None)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id int, text string, secrets string")).collect()
    assert [[tuple(s) for s in r.secrets] for r in got] == [[], [], [("assign", 4, 21)], [("assign", 4, 21)], []]
    assert scan_secrets(spark.createDataFrame([], "doc_id int, text string")).count() == 0
