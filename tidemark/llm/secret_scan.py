"""Secrets in texts, found with one automaton for all rules.

The rules' patterns are compiled together: a nondeterministic automaton that may start a
match at any byte, made deterministic by subset construction, then minimized, and laid
out as a flat transition array over classes of bytes. One pass over a text's bytes tells
which rules occur in it, however many rules there are. The few texts with a hit are then
read by the hit rules alone, which gives the spans with leftmost, non-overlapping matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. `pattern` gives its matches, of which those stay whose `group` has
    `least` characters; `trigger` is what the automaton looks for: a text without it has no
    such secret. Triggers use bytes, classes, groups, alternatives and repetition."""

    kind: str
    pattern: str
    trigger: str
    group: int = 0
    least: int = 1


_KEYWORD = "(password|passwd|secret|token|api_?key)"
_ANY_CASE = re.sub(r"[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", _KEYWORD)
_ASSIGN = _ANY_CASE + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]"""

#: Assigned credentials, cloud access ids, long hexadecimal keys, and self-describing tokens.
RULES = (
    Rule("assign", _ASSIGN + "+)", _ASSIGN + ")", group=2, least=8),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]", least=16),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{32}", least=32),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]", least=40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]", least=15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.eyJ"),
)


class _Nfa:
    """Nondeterministic automaton of several patterns; a state's moves are (bytes or None, next state)."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int] | None, int]]] = [[]]

    def state(self) -> int:
        self.moves.append([])
        return len(self.moves) - 1

    def add(self, tree, at: int) -> int:
        """Append a parsed pattern after state `at`; the state it ends in."""
        for op, arg in tree:
            op = str(op)
            if op in ("LITERAL", "IN"):
                to = self.state()
                self.moves[at].append((_bytes_of(op, arg), to))
                at = to
            elif op == "SUBPATTERN":
                at = self.add(arg[-1], at)
            elif op == "BRANCH":
                ends, to = [self.add(option, at) for option in arg[1]], self.state()
                for end in ends:
                    self.moves[end].append((None, to))
                at = to
            elif op == "MAX_REPEAT":
                low, high, inner = arg
                for _ in range(low):
                    at = self.add(inner, at)
                if str(high) == "MAXREPEAT":
                    loop = self.state()
                    self.moves[at].append((None, loop))
                    self.moves[self.add(inner, loop)].append((None, loop))
                    at = loop
                else:
                    outs = [at]
                    for _ in range(high - low):
                        outs.append(self.add(inner, outs[-1]))
                    at = self.state()
                    for out in outs:
                        self.moves[out].append((None, at))
            else:
                raise ValueError(f"a trigger can't use {op}")
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for on, to in self.moves[todo.pop()]:
                if on is None and to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(seen)


def _bytes_of(op: str, arg) -> frozenset[int]:
    if op == "LITERAL":
        found = {arg}
    else:
        found = set()
        for kind, value in arg:
            if str(kind) not in ("LITERAL", "RANGE"):
                raise ValueError(f"a trigger's class can't use {kind}")
            found |= {value} if str(kind) == "LITERAL" else set(range(value[0], value[1] + 1))
    if max(found) > 127:
        raise ValueError("triggers are ASCII")
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """Minimal deterministic automaton. State s goes on class c to `moves[s + c]`; states are
    multiples of the number of classes, and those from `accepting` on report `hits`."""

    classes: bytes  # class of each byte
    moves: list[int]
    accepting: int
    hits: dict[int, int]  # bits of the rules that end in a state

    def scan(self, text: bytes) -> int:
        """Bits of the rules whose triggers occur in the text."""
        moves, accepting, state, found = self.moves, self.accepting, 0, 0
        for c in text.translate(self.classes):
            state = moves[state + c]
            if state >= accepting:
                found |= self.hits[state]
        return found


def compile_rules(triggers: Sequence[str]) -> Automaton:
    """One automaton that reports every trigger wherever it occurs."""
    nfa = _Nfa()
    ends = {nfa.add(re._parser.parse(trigger), 0): 1 << i for i, trigger in enumerate(triggers)}
    # Bytes that every state treats alike form a class.
    sets = {on for moves in nfa.moves for on, _ in moves if on}
    kinds: dict[frozenset, int] = {}
    classes = bytes(kinds.setdefault(frozenset(s for s in sets if b in s), len(kinds)) for b in range(256))
    example = [classes.index(c) for c in range(len(kinds))]

    # Subset construction; the start is part of every subset, so a match may begin anywhere.
    start = nfa.closure({0})
    subsets, table = {start: 0}, []
    todo = [start]
    for subset in todo:
        row = []
        for byte in example:
            to = nfa.closure({0, *(t for s in subset for on, t in nfa.moves[s] if on and byte in on)})
            if to not in subsets:
                subsets[to] = len(subsets)
                todo.append(to)
            row.append(subsets[to])
        table.append(row)
    hits = [sum(bit for end, bit in ends.items() if end in subset) for subset in todo]

    # Minimization: part states by what they report, then by the parts they lead to, until stable.
    part, count = hits, len(set(hits))
    while True:
        seen: dict[tuple, int] = {}
        part = [seen.setdefault((part[s], *(part[t] for t in table[s])), len(seen)) for s in range(len(table))]
        if len(seen) == count:
            break
        count = len(seen)
    first = {p: s for s, p in reversed(list(enumerate(part)))}
    order = sorted(first, key=lambda p: (hits[first[p]] > 0, first[p]))
    at = {p: i * len(kinds) for i, p in enumerate(order)}
    moves = [at[part[t]] for p in order for t in table[first[p]]]
    quiet = sum(not hits[first[p]] for p in order)
    return Automaton(classes, moves, quiet * len(kinds), {at[p]: hits[first[p]] for p in order if hits[first[p]]})


SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(texts: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """`texts` with `secrets`: kind, start and end (code points, end exclusive) of every secret.

    Each rule's matches are leftmost and don't overlap one another; spans are sorted by start,
    then in the rules' order. Null and empty texts have an empty list; repeated rows are
    scanned each; an existing column `secrets` is replaced.
    """
    texts = texts.drop("secrets")
    automaton = compile_rules([rule.trigger for rule in rules])
    schema = texts.withColumn("secrets", F.lit(None).cast(SPANS)).schema
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def spans(text: str | None) -> list[dict]:
        if not text or not (found := automaton.scan(text.encode())):
            return []
        out = [
            (match.start(), i, match.end())
            for i, rule in enumerate(rules)
            if found >> i & 1
            for match in re.finditer(rule.pattern, text)
            if len(match[rule.group]) >= rule.least
        ]
        return [{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in sorted(out)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.slice(low, 500)
                found = [spans(text.as_py()) for text in some.column(text_col)]
                yield some.append_column("secrets", pa.array(found, spans_type))

    return texts.mapInArrow(scan, schema)


def mask_secrets(texts: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """`texts` with every secret replaced by `[kind]`; overlapping spans are masked as one, by the first's kind."""
    merged = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda acc, s: F.when(
            s["start"] >= acc["at"],
            F.struct(
                F.concat(
                    acc["done"],
                    F.substring(F.col(text_col), (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                    F.lit("["),
                    s["kind"],
                    F.lit("]"),
                ).alias("done"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))),
    )
    found = find_secrets(texts, rules, text_col).withColumn("_masked", merged)
    rest = F.substring(F.col(text_col), (F.col("_masked.at") + 1).cast("int"), F.length(text_col))
    masked = F.when(F.size("secrets") > 0, F.concat("_masked.done", rest)).otherwise(F.col(text_col))
    return found.withColumn(text_col, masked).select(*texts.columns)


def _spelled(spans):
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, all spans, and a digest of the basic ones."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_spelled(basic), 256).alias("base_sha256"),
        _spelled(F.col("secrets")).alias("spans"),
    )
