"""Personal data and secrets replaced by pseudonyms of the same format.

Card, account (IBAN), telephone and social security numbers, Argentine tax and
identity numbers, IPv4 addresses and dates are permuted with a key inside the set of valid values of their kind: a card number
becomes another one that passes its check digit, a date another calendar date.
Equal values get equal pseudonyms in every text, different ones differ, and the
layout of separators stays. Only values that pass their kind's rules change, so
other numbers are left alone.

The permutation is a Feistel network over two halves ``x < a`` and ``y < b`` whose
product covers the kind's values exactly, so no round can leave the format. A
round adds a keyed hash of one half to the other. E-mail and IPv6 addresses have no
fixed set of values; they are replaced by a keyed hash in a range kept for examples.
Passwords, tokens and keys become a keyed hash in hexadecimal digits.

The key comes from the caller or from ``PSEUDONYM_KEY``. Without either, each process
draws its own: pseudonyms then agree within its results, and with no others. All steps
are SQL functions. The key is part of the query plan: keep plans and event logs as safe
as the key.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.tables import load

ROUNDS = 8

NUMBERS = (
    r"(?<![\w@/]|[\w.,+-][.,+-]|^[.-])(?:"
    r"\d{4}-\d{2}-\d{2}|\d{2}([/.])\d{2}\1\d{4}"  # dates, day first unless ISO
    r"|\d{3}-\d{2}-\d{4}"
    r"|\d{1,3}(?:\.\d{1,3}){3}"
    r"|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{5}|\d{13,19}"
    r"|\d{2}-\d{8}-\d|(?<=(?:DNI|dni)[ :]{1,2})\d{1,2}(\.?)\d{3}\4\d{3}"  # Argentine tax and identity numbers
    r"|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    r"|\+[2-9]\d(?:[ .()-]{0,2}\d){8,13}"
    r"|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
    r")(?![\w@/]|[.,-]\d)"
)
_HEX = "[0-9A-Fa-f]{1,4}"
#: E-mail addresses in any script, and IPv6 addresses whose first group holds a digit.
ADDRESSES = (
    r"[\p{L}\p{M}\p{N}_%+-][\p{L}\p{M}\p{N}._%+-]*@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)*\.[\p{L}\p{M}]{2,}"
    rf"|(?<![\w:.])(?=[A-Fa-f]{{0,3}}[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])"
)

_SECRET = (
    r"(?i:password|passwd|pwd|passphrase|contrase\u00f1a|secret|token|credential|(?:api|access|private|account|auth|encryption)[_ -]?key)"
    r"[\"']?\s{0,3}[:=]\s{0,3}"
)
_KEYS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?s:.{0,20000}?)-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}\b|gh[pousr]_\w{30,}|github_pat_\w{30,}|xox[a-z]-[\w-]{10,}|sk-[\w-]{20,}|eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]+)"
    r"|(?<=\bBearer )[\w.~+/=-]{16,}"
)
#: Every match of ``SECRETS`` has one of these in or before it, in any case.
SECRET_WORDS = (
    "passw", "pwd", "passphrase", "contrase", "secret", "token", "credential", "key", "akia", "asia",
    "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "xox", "sk-", "eyj", "bearer ",
)
#: Keys of known forms, and what is assigned to a secret's name: any quoted text, or a word with a digit.
SECRETS = (
    rf"{_KEYS}|(?<={_SECRET}\")[^\"\r\n]{{6,200}}(?=\")|(?<={_SECRET}')[^'\r\n]{{6,200}}(?=')"
    rf"|(?<={_SECRET})(?=[^\s\"'<>,;]{{0,200}}[0-9])[^\s\"'<>,;]{{8,}}"
)

_LUHN = (
    "aggregate(sequence(1, length({d})), 0, (t, i) -> t + "
    "IF(i % 2 = 0, 2 * int(substr({d}, -i, 1)) - IF(int(substr({d}, -i, 1)) > 4, 9, 0), int(substr({d}, -i, 1))))"
)

#: Last digit of an Argentine tax number, from the ten before it.
_TAX = (
    "least(9, (11 - aggregate(sequence(1, 10), 0, (t, i) -> t + int(substr({d}, i, 1)) * int(substr('5432765432', i, 1))) % 11) % 11)"
)
#: Remainder by 97 of an account number, its first four characters last and letters read as 10 to 35.
_ACCOUNT = (
    "aggregate(split(concat(substr(replace({m}, ' '), 5), left({m}, 2), {check}), ''), 0L, "
    "(t, c) -> (t * IF(c > '9', 100, 10) + bigint(conv(c, 36, 10))) % 97)"
)

#: Digits ``d`` of a match ``m``, and its date if it is one.
_PARTS = r"""transform(found, m -> named_struct('m', m, 'd', regexp_replace(m, '[^0-9]', ''), 'o', split(m, '[.]'), 'day',
  CASE WHEN m RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_cast(m AS date)
       WHEN m RLIKE '^[0-9]{2}[/.][0-9]{2}[/.][0-9]{4}$' THEN try_cast(concat_ws('-', substr(m, 7), substr(m, 4, 2), substr(m, 1, 2)) AS date) END))"""

_KINDS = rf"""transform(parts, p -> struct(p.m AS m, p.d AS d, p.o AS o, p.day AS day, CASE
  WHEN year(p.day) BETWEEN 1900 AND 2099 THEN 'date'
  WHEN p.m RLIKE '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' AND substr(p.d, 1, 3) NOT IN ('000', '666') AND p.d < '9'
    AND substr(p.d, 4, 2) > '00' AND substr(p.d, 6) > '0000' THEN 'security'
  WHEN size(p.o) = 4 AND p.m RLIKE '^[0-9.]+$' AND forall(p.o, o -> int(o) < 256) THEN 'ip'
  WHEN p.m RLIKE '^[A-Z]' THEN IF(length(p.d) >= 10 AND {_ACCOUNT.format(m="p.m", check="substr(p.m, 3, 2)")} = 1, 'account', NULL)
  WHEN p.m RLIKE '^[0-9]{{2}}-[0-9]{{8}}-' THEN IF(p.m RLIKE '^(2[0347]|3[034])' AND {_TAX.format(d="p.d")} = int(right(p.d, 1)), 'tax', NULL)
  WHEN length(p.d) IN (7, 8) AND p.m RLIKE '^[0-9]{{1,2}}[.]?[0-9]{{3}}[.]?[0-9]{{3}}$' THEN 'identity'
  WHEN p.m RLIKE '^[+][2-9]' THEN 'abroad'
  WHEN length(p.d) >= 13 AND p.m NOT LIKE '+%' AND p.d RLIKE '^[2-6]' AND {_LUHN.format(d="p.d")} % 10 = 0 THEN 'card'
  WHEN length(p.d) IN (10, 11) AND p.m RLIKE '[-+ .)]' AND right(p.d, 10) RLIKE '^[2-9][0-9]{{2}}[2-9]' THEN 'phone' END AS kind))"""

#: Halves of each value and their sizes. 73,049 days from 1900 to 2099 are 17 x 4,297.
_HALVES = """transform(kinds, p -> struct(p.m AS m, p.d AS d, p.kind AS kind, CASE p.kind
  WHEN 'date' THEN struct(bigint(datediff(p.day, date'1900-01-01') div 4297) AS x, bigint(datediff(p.day, date'1900-01-01') % 4297) AS y, 17L AS a, 4297L AS b)
  WHEN 'security' THEN struct((bigint(substr(p.d, 1, 3)) - IF(substr(p.d, 1, 3) > '666', 2, 1)) * 99 + bigint(substr(p.d, 4, 2)) - 1 AS x,
    bigint(substr(p.d, 6)) - 1 AS y, 898L * 99 AS a, 9999L AS b)
  WHEN 'ip' THEN struct(bigint(p.o[0]) * 256 + bigint(p.o[1]) AS x, bigint(p.o[2]) * 256 + bigint(p.o[3]) AS y, 65536L AS a, 65536L AS b)
  WHEN 'card' THEN struct(bigint(substr(p.d, 2, 5)) AS x, bigint(substr(p.d, 7, length(p.d) - 7)) AS y, 100000L AS a, bigint(rpad('1', length(p.d) - 6, '0')) AS b)
  WHEN 'phone' THEN struct((bigint(substr(p.d, -10, 3)) - 200) * 800 + bigint(substr(p.d, -7, 3)) - 200 AS x, bigint(right(p.d, 4)) AS y, 640000L AS a, 10000L AS b)
  WHEN 'identity' THEN struct(bigint(substr(p.d, 2, length(p.d) - 5)) AS x, bigint(right(p.d, 4)) AS y, bigint(rpad('1', length(p.d) - 4, '0')) AS a, 10000L AS b)
  WHEN 'tax' THEN struct(bigint(substr(p.d, 3, 4)) AS x, bigint(substr(p.d, 7, 4)) AS y, 10000L AS a, 10000L AS b)
  WHEN 'account' THEN struct(bigint(substr(p.d, -8, 4)) AS x, bigint(right(p.d, 4)) AS y, 10000L AS a, 10000L AS b)
  WHEN 'abroad' THEN struct(bigint(substr(p.d, -8, 4)) AS x, bigint(right(p.d, 4)) AS y, 10000L AS a, 10000L AS b)
  END AS h))"""

_DRAW = "bigint(conv(substr(sha2(concat_ws('|', {key}, p.kind, length(p.d), r, {half}), 256), 1, 15), 16, 10))"

_MIXED = f"""transform(halves, p -> struct(p.m AS m, p.d AS d, p.kind AS kind, IF(p.h IS NULL, NULL, aggregate(sequence(1, {ROUNDS}), p.h, (s, r) -> IF(r % 2 = 1,
  struct((s.x + {_DRAW.format(key="{key}", half="s.y")}) % s.a AS x, s.y AS y, s.a AS a, s.b AS b),
  struct(s.x AS x, (s.y + {_DRAW.format(key="{key}", half="s.x")}) % s.b AS y, s.a AS a, s.b AS b)))) AS n))"""

#: The new digits, in the order of the old ones; addresses are written out at once.
_DIGITS = """transform(mixed, p -> struct(p.m AS m, p.kind AS kind, CASE p.kind
  WHEN 'date' THEN date_format(date_add(date'1900-01-01', int(p.n.x * 4297 + p.n.y)), IF(p.m LIKE '____-%', 'yyyyMMdd', 'ddMMyyyy'))
  WHEN 'security' THEN concat(lpad(string(p.n.x div 99 + IF(p.n.x div 99 >= 665, 2, 1)), 3, '0'), lpad(string(p.n.x % 99 + 1), 2, '0'), lpad(string(p.n.y + 1), 4, '0'))
  WHEN 'ip' THEN concat_ws('.', p.n.x div 256, p.n.x % 256, p.n.y div 256, p.n.y % 256)
  WHEN 'card' THEN concat(left(p.d, 1), lpad(string(p.n.x), 5, '0'), lpad(string(p.n.y), length(p.d) - 7, '0'))
  WHEN 'phone' THEN concat(left(p.d, length(p.d) - 10), string(p.n.x div 800 + 200), string(p.n.x % 800 + 200), lpad(string(p.n.y), 4, '0'))
  WHEN 'identity' THEN concat(left(p.d, 1), lpad(string(p.n.x), length(p.d) - 5, '0'), lpad(string(p.n.y), 4, '0'))
  WHEN 'tax' THEN concat(left(p.d, 2), lpad(string(p.n.x), 4, '0'), lpad(string(p.n.y), 4, '0'))
  WHEN 'account' THEN concat(left(p.d, length(p.d) - 8), lpad(string(p.n.x), 4, '0'), lpad(string(p.n.y), 4, '0'))
  WHEN 'abroad' THEN concat(left(p.d, length(p.d) - 8), lpad(string(p.n.x), 4, '0'), lpad(string(p.n.y), 4, '0'))
  END AS d))"""

_CHECKED = f"""transform(digits, p -> struct(p.m AS m, p.kind AS kind, CASE p.kind
  WHEN 'card' THEN concat(p.d, string((10 - {_LUHN.format(d="concat(p.d, '0')")} % 10) % 10))
  WHEN 'tax' THEN concat(p.d, string({_TAX.format(d="p.d")})) ELSE p.d END AS d))"""

#: New digits in the places of the old ones.
_WRITTEN = """transform(checked, p -> CASE WHEN p.kind IS NULL THEN p.m WHEN p.kind = 'ip' THEN p.d ELSE array_join(
  transform(sequence(1, length(p.m)), i -> IF(substr(p.m, i, 1) BETWEEN '0' AND '9',
    substr(p.d, length(regexp_replace(substr(p.m, 1, i), '[^0-9]', '')), 1), substr(p.m, i, 1))), '') END)"""

#: Account numbers get the check digits of their new digits.
_SEALED = f"""zip_with(written, checked, (w, p) -> IF(p.kind = 'account',
  concat(left(w, 2), lpad(string(98 - {_ACCOUNT.format(m="w", check="'00'")}), 2, '0'), substr(w, 5)), w))"""


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rejoined(text: Column, pattern: str, values: Column) -> Column:
    """``text`` with its matches of ``pattern`` replaced by ``values``, one for each."""
    between = F.split(text, pattern, -1)
    return F.array_join(F.zip_with(between, F.array_append(values, F.lit("")), lambda a, b: F.concat(a, b)), "")


def _hashed(docs: DataFrame, gate: Column, pattern: str, name: str, count: Column) -> DataFrame:
    """``row, text, n_private`` with each match ``m`` of ``pattern`` replaced by the SQL ``name``; ``count`` is raised by their number.

    Texts without a match of the simpler ``gate`` have none of ``pattern``.
    """
    found = docs.withColumn("found", F.when(gate, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    return found.select(
        "row",
        F.when(F.size("found") > 0, _rejoined(F.col("text"), pattern, F.expr(f"transform(found, m -> {name})"))).otherwise(F.col("text")).alias("text"),
        (count + F.coalesce(F.greatest(F.size("found"), F.lit(0)), F.lit(0))).alias("n_private"),
    )


@functools.cache
def _own_key() -> str:
    return secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced, and ``n_private``, how many values were.

    All other columns stay; one named ``n_private`` is replaced. A NULL text stays
    NULL with a count of 0, and texts without personal data are returned unchanged.
    Repeated rows stay repeated, and an empty table stays empty.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or _own_key()
    inner = docs.select(F.col("text"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    # A letter comes first, so that no hash reads as a number.
    drawn = f"sha2(concat_ws('|', {_quoted(key)}, 'secret', m), 256)"
    hidden = f"concat(translate(left({drawn}, 1), '0123456789', 'abcdefabcd'), substr({drawn}, 2, greatest(length(m), 16) - 1))"
    # Plain words are found much faster than patterns, and few texts hold one.
    hinted = functools.reduce(Column.__or__, [F.lower("text").contains(word) for word in SECRET_WORDS])
    steps = _hashed(inner, hinted & F.col("text").rlike(f"{_SECRET}|{_KEYS}"), SECRETS, hidden, F.lit(0)).withColumn(
        "found", F.when(F.col("text").rlike("[0-9]{4}|[0-9][.][0-9]|[+][2-9][0-9]"), F.regexp_extract_all("text", F.lit(NUMBERS), F.lit(0)))
    )
    for name, step in {
        "parts": _PARTS,
        "kinds": _KINDS,
        "halves": _HALVES,
        "mixed": _MIXED.replace("{key}", _quoted(key)),
        "digits": _DIGITS,
        "checked": _CHECKED,
        "written": _WRITTEN,
        "sealed": _SEALED,
    }.items():
        # Most texts hold no candidate and skip every step.
        steps = steps.withColumn(name, F.when(F.size("found") > 0, F.expr(step)))
    numbers = steps.select(
        "row",
        F.when(F.size("found") > 0, _rejoined(F.col("text"), NUMBERS, F.col("sealed"))).otherwise(F.col("text")).alias("text"),
        (F.col("n_private") + F.coalesce(F.size(F.filter("kinds", lambda p: p["kind"].isNotNull())), F.lit(0))).alias("numbers"),
    )
    drawn = f"sha2(concat_ws('|', {_quoted(key)}, 'mail', lower(m)), 256)"
    name = (
        f"IF(contains(m, '@'), concat('p', left({drawn}, 16), '@example.invalid'), "
        f"concat('2001:db8:', regexp_replace(left({drawn}, 24), '(.{{4}})(?!$)', '$1:')))"
    )
    replaced = _hashed(numbers, F.col("text").rlike("@|:[0-9A-Fa-f]*:"), ADDRESSES, name, F.col("numbers"))
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() != "n_private"]
    return replaced.select(*kept, "n_private")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data."""
    return pseudonymise(load(spark, tables_dir, "documents").select("doc_id", "text"))
