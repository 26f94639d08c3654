"""Find credentials in texts, without the look-alikes.

Long unbroken strings are candidates: keys and tokens, but also paths, checksums,
identifiers and long words. So is any value given to a name such as ``password``, however short. A random forest tells them apart by length, by how characters
follow each other, by how much of the string is ordinary words, by where the text is from
and by the words before it. It is trained here from a table of labelled findings.
"""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+={0,2}")
#: A name with ``=`` or ``:`` after it, and the value that follows.
_NAMED = re.compile(r"""(?<![\w.\-])([\w.\-]++)["'\]]*+[\x20\t]*+(?:=>|:=|[=:])[\x20\t]*+(?:(?:Bearer|Basic)[\x20\t]++)?""")
_VALUE = re.compile(r"""(?:"(?=[^"\n]+")([^"\n]+)|'(?=[^'\n]+')([^'\n]+)|["']?([^\s"']*[^\s"',;.)]))""")
_BEFORE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: Words that often stand before a credential, and before a harmless string.
_TELLING = frozenset("api apikey auth authorization bearer credential key pass passwd password private pwd secret token".split())
_HARMLESS = frozenset("build checksum commit digest etag example guid hash id md5 order page path placeholder revision sample sha test uuid version".split())
#: Ordinary words and word parts in identifiers and prose.
_WORDS = re.compile(
    "about|after|and|are|the|that|this|with|from|for|not|you|all|can|has|was|one|our|out|use|end|per|pre|pro|com|org|www|http|user|name|data|file|path|page|test|list|item|type|value|index|"
    "config|server|client|public|private|license|version|example|sample|table|column|string|number|report|order|image|style|class|method|object|tion|ment|ing|ent|ion|ate|ter|est|ver|con|der|und|ein|ich|sch|que|los|las|des|les|ado|ous|able|less|ness"
)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each string that may be a credential; a named value may hold a long string that counts too."""
    found = {m.span() for m in _CANDIDATE.finditer(text)}
    for name in _NAMED.finditer(text):
        if not _TELLING.isdisjoint(w.lower() for w in _BEFORE.findall(name[1])) and (value := _VALUE.match(text, name.end())):
            found.add(value.span(value.lastindex))
    return sorted(found)


def describe(value: str, before: str, path: str) -> list[float]:
    """The candidate in numbers; ``before`` is the text in front of it."""
    n = len(value)
    kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    counts = Counter(value)
    words = {w.lower() for w in _BEFORE.findall(before)[-4:]}
    places = {w.lower() for w in _BEFORE.findall(path)}
    return [
        float(min(n, 256)),
        -sum(k / n * math.log2(k / n) for k in counts.values()),
        sum(a != b for a, b in zip(kind, kind[1:])) / n,
        kind.count("d") / n,
        kind.count("u") / n,
        kind.count("s") / n,
        sum(map(len, _WORDS.findall(value.lower()))) / n,
        float(not words.isdisjoint(_TELLING)) - float(not words.isdisjoint(_HARMLESS)),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(not places.isdisjoint(("test", "tests", "example", "examples", "docs", "fixtures"))),
    ]


def text_before(text: str, at: int, words: int = 4) -> str:
    """So much of the text in front of ``at`` that it holds the last few words, however long they and the gaps are."""
    size = 48
    while size < at and len(text[at - size : at].split()) <= words:
        size *= 4
    return text[max(0, at - size) : at]


def labelled_findings(n: int = 4000, seed: int = 5) -> list[tuple[str, str, str, int]]:
    """Training table: text before, candidate, path, and 1 for a credential. All are made up by a rule."""
    draw = random.Random(seed)
    raw = lambda k: draw.getrandbits(8 * k).to_bytes(k, "big")
    parts = "the er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve ung sch ein que ado ción ment aux tion ing able".replace("ó", "o").split()
    word = lambda k: "".join(draw.choice(parts) for _ in range(k))
    credential = [
        lambda: raw(draw.choice((16, 20, 24, 32))).hex(), lambda: base64.b64encode(raw(draw.randint(15, 48))).decode(), lambda: base64.urlsafe_b64encode(raw(draw.randint(15, 48))).decode().rstrip("="),
        lambda: draw.choice(("sk_live_", "ghp_", "xoxb-", "key-")) + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=draw.randint(16, 40))),
    ]
    signs = "!#$%&*+-.?@^_~"
    password = [
        lambda: "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789" + signs, k=draw.randint(8, 15))),
        lambda: word(draw.randint(2, 4)).capitalize().translate(str.maketrans(dict(zip("oeai", draw.choice(("03ai", "0e4i", "034i", "oea1")))))) + draw.choice(signs) + str(draw.randint(1, 999)),
    ]
    plain = [lambda: word(draw.randint(1, 4)), lambda: word(2).capitalize(), lambda: str(draw.randint(0, 9999)), lambda: "${" + word(2).upper() + "}", lambda: f"<{word(3)}>", lambda: f"{word(2)}.{word(2)}", lambda: "*" * draw.randint(3, 12), lambda: " ".join(word(2) for _ in range(draw.randint(2, 6)))]
    checksum = lambda: raw(draw.choice((16, 20, 32))).hex()
    harmless = [
        lambda: (word(2), word(draw.randint(5, 12))), lambda: (word(2), word(draw.randint(5, 9)).upper()), lambda: (word(2), "/".join(word(2) for _ in range(draw.randint(4, 8)))), lambda: (word(2), "_".join(word(2) for _ in range(draw.randint(4, 6)))),
        lambda: (word(1), "".join(draw.choices("0123456789", k=draw.randint(16, 20)))), lambda: (word(1), draw.choice("-=_/") * draw.randint(16, 80)), lambda: ("uuid: ", "-".join((raw(4).hex(), raw(2).hex(), raw(2).hex(), raw(2).hex(), raw(6).hex()))),
        lambda: (draw.choice(("commit ", "sha256: ", "md5 ", "checksum = ", "etag: ")), checksum()), lambda: (word(2), (word(1) + draw.choice("aeiou")) * draw.randint(6, 12)), lambda: ("password = ", draw.choice(("x", "your-", "changeme")) * 16),
        lambda: (word(1), "-".join(word(2) for _ in range(4)) + f"-20{draw.randint(10, 29)}"),
    ]
    found = []
    for i in range(n):
        path = draw.choice(("", "src/main", "web/page", "config/app", "tests/data"))
        if i % 8 > 5:  # values that only their name makes candidates
            before = draw.choice(("token = ", "api_key: ", "secret=", "password = ", "passwd: ", "pwd=", "DB_PASSWORD="))
            found.append((f'{word(2)} {before}"', draw.choice(password if i % 2 else plain)() + '"', path, i % 2))
        elif i % 2:
            before = draw.choice(("token = ", "api_key: ", "secret=", "password = ", "Authorization: Bearer ", "key ", f"{word(2)} = ", f"{word(2)} "))
            found.append((f"{word(2)} {before}" + draw.choice(('"', "")), draw.choice(credential)(), path, 1))
        else:
            before, value = draw.choice(harmless)()
            found.append((f"{word(2)} {before}" + (" " if before.isalpha() else ""), value, path, 0))
    return found


def train(spark: SparkSession, findings: list[tuple[str, str, str, int]] | None = None) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings (text before, candidate, path, label)."""
    rows = [(float(label), describe(value.rstrip('"'), before, path)) for before, value, path, label in findings or labelled_findings()]
    table = spark.createDataFrame(rows, "label double, found array<double>").select("label", array_to_vector("found").alias("features"))
    return RandomForestClassifier(numTrees=40, maxDepth=8, seed=3).fit(table)


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every credential: ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``secret`` and ``p_secret``.

    Null and empty texts have none, and repeated rows repeat their findings. ``path_col``
    names where a text is from, if known; null counts as unknown.
    """
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string()), ("found", pa.list_(pa.float64()))]

    def described(batches):
        for batch in batches:
            rows = [
                (doc_id, a, b, text[a:b], describe(text[a:b], text_before(text, a), place))
                for doc_id, text, place in zip(*(c.to_pylist() for c in batch.columns)) if text
                for a, b in candidates(text)
            ]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), path.alias("path"))
    found = found.mapInArrow(described, "doc_id long, start long, end long, secret string, found array<double>")
    scored = model.transform(found.withColumn("features", array_to_vector("found")))
    return scored.filter("prediction = 1").select("doc_id", "start", "end", "secret", vector_to_array("probability")[1].alias("p_secret"))
