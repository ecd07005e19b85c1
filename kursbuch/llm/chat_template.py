"""Chat formatting with compiled templates.

A small template language says how a conversation becomes training text::

    {% for message in messages %} ... {% endfor %}
    {% if message.role == 'assistant' %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      marks text that the model learns to write
    {{ message.text | escape }}

Templates can read the messages and nothing else: names resolve to the given
variables, attributes to keys of a message, and filters to the ones listed
here. The source is parsed to a tree, constants are folded, and every node
becomes a Python closure that appends to the output.

Null roles and texts read as empty. Turns are put in order of ``turn`` (nulls
last), then role and text; repeated rows are turns of their own. Rows without a
``conv_id`` make up one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = ("{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

# Beginnings of strings that chat models read as control tokens; a backslash after the first character disarms them.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)")


def escape(text: str) -> str:
    """Disarm control strings; unescape gives the text back exactly."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
TAG = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.S)
TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|(==|!=|[|.()+])|([A-Za-z_]\w*))")


@dataclass
class Output:
    """Rendered text so far, and the spans of it that the model learns to write."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# A value is ("const", v) or ("call", closure over the variables); folding keeps constants constant.
Value = tuple[str, object]
Node = Callable[[dict, Output], None]


def _apply(function: Callable, *values: Value) -> Value:
    if all(kind == "const" for kind, _ in values):
        return "const", function(*(v for _, v in values))
    readers = [_reader(v) for v in values]
    return "call", lambda names: function(*(read(names) for read in readers))


def _reader(value: Value) -> Callable[[dict], object]:
    kind, v = value
    return v if kind == "call" else lambda names: v


class Expression:
    """Recursive descent over one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            found = TOKEN.match(source, at)
            if not found:
                raise ValueError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()

    def take(self, *texts: str) -> str | None:
        if self.tokens and self.tokens[0][0] in (3, 4) and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Value:
        value = self.either()
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def either(self) -> Value:
        value = self.both()
        while self.take("or"):
            value = _apply(lambda a, b: a or b, value, self.both())
        return value

    def both(self) -> Value:
        value = self.negated()
        while self.take("and"):
            value = _apply(lambda a, b: a and b, value, self.negated())
        return value

    def negated(self) -> Value:
        return _apply(lambda a: not a, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Value:
        value = self.sum()
        while sign := self.take("==", "!="):
            value = _apply((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), value, self.sum())
        return value

    def sum(self) -> Value:
        value = self.filtered()
        while self.take("+"):
            value = _apply(lambda a, b: a + b, value, self.filtered())
        return value

    def filtered(self) -> Value:
        value = self.atom()
        while sign := self.take("|", "."):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if sign == "|" and name not in FILTERS:
                raise ValueError(f"no filter {name!r}")
            value = _apply(FILTERS[name], value) if sign == "|" else _apply(lambda a, key=name: a[key], value)
        return value

    def atom(self) -> Value:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise ValueError("a bracket isn't closed")
            return value
        kind, text = self.tokens.pop(0) if self.tokens else (3, "the end")
        if kind == 3:
            raise ValueError(f"unexpected {text!r}")
        if kind == 4:
            return "call", lambda names: names[text]
        return "const", text[1:-1] if kind == 1 else int(text)


class Template:
    """A parsed template; ``render`` turns messages into text and learned spans."""

    def __init__(self, source: str):
        self.pieces: list[tuple[str, str]] = []
        at = 0
        for tag in TAG.finditer(source):
            self.pieces += [("text", source[at:tag.start()]), ("tag", tag[1]) if tag[1] is not None else ("value", tag[2])]
            at = tag.end()
        self.pieces.append(("text", source[at:]))
        self.pieces.reverse()
        self.body, _ = self.block(())

    def block(self, ends: tuple[str, ...]) -> tuple[Node, str]:
        """Compile up to one of the end tags, and return that tag."""
        nodes: list[str | Node] = []
        while self.pieces:
            kind, source = self.pieces.pop()
            word = source.split(" ", 1)[0]
            if kind == "tag" and word in ends:
                return self.sequence(nodes), source
            node = self.tag(word, source) if kind == "tag" else source if kind == "text" else self.value(source)
            if isinstance(node, str) and nodes and isinstance(nodes[-1], str):
                nodes[-1] += node
            elif node != "":
                nodes.append(node)
        if ends:
            raise ValueError(f"no {ends[-1]}")
        return self.sequence(nodes), ""

    @staticmethod
    def sequence(nodes: list[str | Node]) -> Node:
        steps = [(lambda names, out, text=n: out.add(text)) if isinstance(n, str) else n for n in nodes]

        def run(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)
        return steps[0] if len(steps) == 1 else run

    @staticmethod
    def value(source: str) -> str | Node:
        kind, v = Expression(source).whole()
        return str(v) if kind == "const" else lambda names, out: out.add(str(v(names)))

    def tag(self, word: str, source: str) -> str | Node:
        if word == "for":
            found = re.fullmatch(r"for (\w+) in (.+)", source)
            if not found:
                raise ValueError(f"can't read {source!r}")
            name, items = found[1], _reader(Expression(found[2]).whole())
            body, _ = self.block(("endfor",))

            def loop(names: dict, out: Output) -> None:
                for item in items(names):
                    body({**names, name: item}, out)
            return loop
        if word == "generation":
            learned, _ = self.block(("endgeneration",))

            def mark(names: dict, out: Output) -> None:
                start = out.length
                learned(names, out)
                out.spans.append((start, out.length))
            return mark
        if word != "if":
            raise ValueError(f"no tag {word!r}")
        test = Expression(source[3:]).whole()
        yes, end = self.block(("elif", "else", "endif"))
        no: Node = lambda names, out: None
        if end.startswith("elif"):
            no = self.tag("if", end[2:])
        elif end == "else":
            no, _ = self.block(("endif",))
        if test[0] == "const":
            return yes if test[1] else no
        choose = _reader(test)
        return lambda names, out: (yes if choose(names) else no)(names, out)

    def render(self, messages: list[dict[str, str]]) -> Output:
        out = Output()
        self.body({"messages": messages}, out)
        return out


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: conv_id, formatted text and its learned spans (start, end) in characters."""
    Template(template)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            out = compiled.render([{"role": role, "text": text} for _, role, text in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array(["".join(out.parts)]),
                 pa.array([[{"start": a, "end": b} for a, b in out.spans]],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "learned"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
            .select("conv_id", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
            .mapInArrow(render, "conv_id long, formatted string, learned array<struct<start: long, end: long>>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a text made by the TURNS template."""
    found = re.findall(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", formatted, re.S)
    return [(unescape(role), unescape(text)) for role, text in found]
