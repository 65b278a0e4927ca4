"""Conversations formatted by a compiled template, with a loss mask.

Templates know text, ``{{ expression }}`` and the blocks ``for message in
messages``, ``if``/``elif``/``else`` and ``generation``, which marks the text a
model learns to write. Expressions are strings, ``message.role``,
``message.text``, ``loop.first``, ``loop.last``, ``==``, ``!=``, ``not``, ``and``,
``or``, ``+`` and the filters ``escape`` and ``trim``. Nothing else can be named, so a
template can't reach the program around it.

A template is parsed into a tree, constant parts are folded, and each node
becomes a Python closure that yields text with its mark. Messages are drawn one
at a time: a conversation of any length is formatted in the memory of a turn.

``escape`` makes control strings inside a text harmless and is undone exactly by
``unescape``: backslashes are doubled, and one is put after the first character
of each control string.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}"
)
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_CONTROL = re.compile("|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROLS))
#: Characters after which a formatted conversation goes on in another row.
PART_CHARS = 1 << 20

Chunk = tuple[str, bool]
Scope = dict[str, object]


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}
NAMES = ("message.role", "message.text", "loop.first", "loop.last")
TOKEN = re.compile(r"\s*(?:'([^']*)'|\"([^\"]*)\"|([A-Za-z_][\w.]*)|(==|!=|[+|()]))")


class TemplateError(ValueError):
    """The template isn't valid."""


# Expressions: ("text", value), ("name", path), ("filter", name, a), ("not", a), (operator, a, b).


def parse_expression(source: str) -> tuple:
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        if not (found := TOKEN.match(source, at)):
            raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
        single, double, word, sign = found.groups()
        tokens.append(("text", single if single is not None else double) if word is None and sign is None else ("sign", word or sign))
        at = found.end()

    def take(*signs: str) -> str | None:
        if tokens and tokens[0][0] == "sign" and tokens[0][1] in signs:
            return tokens.pop(0)[1]
        return None

    def atom() -> tuple:
        if take("("):
            node = either()
            if not take(")"):
                raise TemplateError("missing )")
        elif not tokens:
            raise TemplateError("expression ends too early")
        else:
            kind, value = tokens.pop(0)
            if kind != "text" and value not in NAMES:
                raise TemplateError(f"unknown name {value!r}")
            node = (kind if kind == "text" else "name", value)
        while take("|"):
            name = tokens.pop(0)[1] if tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = fold(("filter", name, node))
        return node

    def joined(part: Callable[[], tuple], *signs: str) -> tuple:
        node = part()
        while sign := take(*signs):
            node = fold((sign, node, part()))
        return node

    def negated() -> tuple:
        return fold(("not", negated())) if take("not") else joined(lambda: joined(atom, "+"), "==", "!=")

    def either() -> tuple:
        return joined(lambda: joined(negated, "and"), "or")

    node = either()
    if tokens:
        raise TemplateError(f"unexpected {tokens[0][1]!r}")
    return node


def fold(node: tuple) -> tuple:
    """``node``, or its value if it depends on no message."""
    parts = [part for part in node[1:] if isinstance(part, tuple)]
    return ("text", value_of(node)({})) if all(part[0] == "text" for part in parts) else node


def value_of(node: tuple) -> Callable[[Scope], object]:
    """Closure that computes an expression."""
    kind, *parts = node
    if kind == "text":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope[parts[0]]
    if kind == "filter":
        change, inner = FILTERS[parts[0]], value_of(parts[1])
        return lambda scope: change(str(inner(scope)))
    a, *rest = map(value_of, parts)
    if kind == "not":
        return lambda scope: not a(scope)
    b = rest[0]
    return {
        "==": lambda scope: a(scope) == b(scope),
        "!=": lambda scope: a(scope) != b(scope),
        "+": lambda scope: str(a(scope)) + str(b(scope)),
        "and": lambda scope: a(scope) and b(scope),
        "or": lambda scope: a(scope) or b(scope),
    }[kind]


# Blocks: ("text", value), ("output", expression), ("for", body), ("generation", body), ("if", [(expression, body)]).


def parse(template: str) -> list[tuple]:
    """The template's syntax tree, constants folded."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL)

    def body(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                node = parse_expression(part[2:-2])
                nodes.append(node if node[0] == "text" else ("output", node))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return merged(nodes), f"{word} {rest}"
                if word == "for" and rest.split() == ["message", "in", "messages"]:
                    nodes.append(("for", body(("endfor",))[0]))
                elif word == "generation":
                    nodes.append(("generation", body(("endgeneration",))[0]))
                elif word == "if":
                    nodes += branches(rest)
                else:
                    raise TemplateError(f"unexpected block {part!r}")
            elif part:
                nodes.append(("text", part))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return merged(nodes), ""

    def branches(condition: str) -> list[tuple]:
        kept = []
        end = f"elif {condition}"
        while not end.startswith("endif"):
            word, _, rest = end.partition(" ")
            test = parse_expression(rest) if word == "elif" else ("text", True)
            nodes, end = body(("elif", "else", "endif") if word == "elif" else ("endif",))
            if test[0] != "text" or test[1]:  # a branch that can't be taken goes
                kept.append((test, nodes))
        if kept and kept[0][0][0] == "text":
            return kept[0][1]
        return [("if", kept)] if kept else []

    return body(())[0]


def merged(nodes: list[tuple]) -> list[tuple]:
    """Neighbouring constant texts joined."""
    out: list[tuple] = []
    for constant, run in itertools.groupby(nodes, lambda n: n[0] == "text"):
        out += [("text", "".join(str(n[1]) for n in run))] if constant else run
    return out


def block_of(nodes: list[tuple]) -> Callable[[Scope], Iterator[Chunk]]:
    """Closure that yields a body's text, each piece with its mark."""
    steps = [step_of(*node) for node in nodes]
    return lambda scope: (chunk for step in steps for chunk in step(scope))


def step_of(kind: str, content) -> Callable[[Scope], Iterable[Chunk]]:
    if kind == "text":
        return lambda scope: ((content, bool(scope.get("marked"))),)
    if kind == "output":
        value = value_of(content)
        return lambda scope: ((str(value(scope)), bool(scope.get("marked"))),)
    if kind == "if":
        cases = [(value_of(test), block_of(nodes)) for test, nodes in content]
        return lambda scope: next((inner(scope) for test, inner in cases if test(scope)), ())
    inner = block_of(content)
    if kind == "generation":
        return lambda scope: inner(scope | {"marked": True})

    def loop(scope: Scope) -> Iterator[Chunk]:
        messages = iter(scope["messages"])
        following, first = next(messages, None), True
        while following is not None:
            (role, text), following = following, next(messages, None)
            names = {"message.role": role, "message.text": text, "loop.first": first, "loop.last": following is None}
            yield from inner(scope | names)
            first = False

    return loop


@functools.lru_cache(maxsize=16)
def compile_template(template: str) -> Callable[[Iterable[tuple[str, str]]], Iterator[Chunk]]:
    """Function from messages ``(role, text)`` to pieces of text, each marked if a model should learn it."""
    run = block_of(parse(template))
    return lambda messages: run({"messages": messages})


def read_back(chunks: Iterable[Chunk], learnt: Callable[[str], None], seen: Callable[[str], None]) -> Iterator[tuple[str, str]]:
    """Turns recovered from formatted text; marked text and all text are passed on as they come."""
    waiting: list[str] = []
    for text, marked in chunks:
        seen(text)
        if marked:
            learnt(unescape(text))
        waiting.append(text)
        if "<|end|>" in text:
            whole, end = "".join(waiting), 0
            for turn in TURN.finditer(whole):
                yield unescape(turn[1]), unescape(turn[2])
                end = turn.end()
            waiting = [whole[end:]]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, part, text, learnt``. A conversation's text is that of its
    parts in order; only those over ``PART_CHARS`` characters have more than part 0,
    and no turn's text is cut. ``learnt`` is the loss mask: the spans of ``text``,
    in characters from ``start`` up to ``end``, that a model should learn to write. The parts
    of a conversation follow each other in one partition.

    Rows are taken by turn, those of one turn by role and text; repeated rows are
    repeated turns. NULL roles and texts count as empty. An empty table gives no
    rows, and other columns are ignored.
    """
    parse(template)  # errors show here, not in a task

    def parts(chunks: Iterable[Chunk]) -> Iterator[tuple[int, str, list[dict[str, int]]]]:
        part, size, texts, learnt = 0, 0, [], []
        for text, marked in chunks:
            if size >= PART_CHARS:
                yield part, "".join(texts), learnt
                part, size, texts, learnt = part + 1, 0, [], []
            if marked and text:
                learnt.append({"start": size, "end": size + len(text)})
            texts.append(text)
            size += len(text)
        yield part, "".join(texts), learnt

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        held, size = [], 0
        for conv_id, own in itertools.groupby(rows, lambda row: row[0]):
            for part in parts(compile_template(template)((role, text) for _, role, text in own)):
                held.append((conv_id, *part))
                size += len(part[1])
                if size >= PART_CHARS or len(held) >= 1000:
                    yield pd.DataFrame(held, columns=["conv_id", "part", "text", "learnt"])
                    held, size = [], 0
        if held:
            yield pd.DataFrame(held, columns=["conv_id", "part", "text", "learnt"])

    empty = F.lit("")
    return (
        turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInPandas(
            run,
            f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, part int, text string, "
            "learnt array<struct<start: bigint, end: bigint>>",
        )
    )


def chunks_of(text: str, learnt: Iterable[Mapping[str, int]]) -> Iterator[Chunk]:
    """The pieces of one part of a formatted conversation, each with its mark."""
    at = 0
    for span in learnt:
        yield text[at : span["start"]], False
        yield text[span["start"] : span["end"]], True
        at = span["end"]
    yield text[at:], False
