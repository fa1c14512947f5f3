"""Compiling chat templates to Python functions.

The language is a small, closed subset of what chat templates use::

    {% for message in messages %} ... {% endfor %}
    {% if message.role == "user" %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% set name = expression %}
    {{ message.text | escape }}
    {% generation %} what the model is to learn {% endgeneration %}

Expressions know text, numbers, ``true``, ``false``, ``none``, names, fields
of mappings, ``+``, ``==``, ``!=``, ``and``, ``or``, ``not``, brackets and
the given filters. There are no calls, no attributes of Python objects and
no open loops, so a template can neither reach the interpreter nor run on.

A template is parsed into a syntax tree, constants are folded, and each node
becomes a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

TAGS = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.DOTALL)
TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))""", re.DOTALL)
CONSTANTS = {"true": True, "false": False, "none": None}
ESCAPES = {"n": "\n", "t": "\t"}

Scope = dict[str, Any]
Filters = Mapping[str, Callable[[Any], Any]]


class TemplateError(ValueError):
    """The template is not valid."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of the values of other nodes, without side effects."""

    what: str
    parts: tuple


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Choose:
    condition: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Assign:
    name: str
    value: Any


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class Output:
    """Rendered text, and the spans of it that the model generates."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class ExpressionParser:
    """Recursive descent over one expression."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def accept(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != 1 and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def whole(self) -> Any:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self) -> Any:
        node = self.both()
        while self.accept("or"):
            node = Apply("or", (node, self.both()))
        return node

    def both(self) -> Any:
        node = self.negation()
        while self.accept("and"):
            node = Apply("and", (node, self.negation()))
        return node

    def negation(self) -> Any:
        return Apply("not", (self.negation(),)) if self.accept("not") else self.comparison()

    def comparison(self) -> Any:
        node = self.total()
        while sign := self.accept("==", "!="):
            node = Apply(sign, (node, self.total()))
        return node

    def total(self) -> Any:
        node = self.filtered()
        while self.accept("+"):
            node = Apply("+", (node, self.filtered()))
        return node

    def filtered(self) -> Any:
        node = self.single()
        while self.accept("|"):
            name = self.word("a filter")
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            node = Apply(f"|{name}", (node,))
        return node

    def word(self, what: str) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != 3:
            raise TemplateError(f"expected {what}")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def single(self) -> Any:
        if self.accept("("):
            node = self.either()
            if not self.accept(")"):
                raise TemplateError("a bracket is not closed")
        elif self.at < len(self.tokens) and self.tokens[self.at][0] in (1, 2):
            kind, text = self.tokens[self.at]
            self.at += 1
            node = Constant(int(text) if kind == 2 else re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        else:
            name = self.word("a value")
            node = Constant(CONSTANTS[name]) if name in CONSTANTS else Name(name)
        while self.accept("."):
            node = Apply("field", (node, Constant(self.word("a field"))))
        return node


class TemplateParser:
    """Turns the source into a tuple of statement nodes."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.items, at = filters, [], 0
        for tag in TAGS.finditer(source):
            self.items += [("text", source[at : tag.start()]), ("show", tag[1]) if tag[1] is not None else ("do", tag[2].strip())]
            at = tag.end()
        self.items.append(("text", source[at:]))
        self.at = 0

    def expression(self, source: str) -> Any:
        return ExpressionParser(source, self.filters).whole()

    def block(self, *ends: str) -> tuple[tuple, str]:
        """Statements up to a tag that begins with one of ``ends``."""
        body: list = []
        while self.at < len(self.items):
            kind, content = self.items[self.at]
            self.at += 1
            if kind == "text":
                body += [Show(Constant(content))] if content else []
            elif kind == "show":
                body.append(Show(self.expression(content)))
            else:
                word, _, rest = content.partition(" ")
                if word in ends:
                    return tuple(body), content
                body.append(self.statement(word, rest.strip()))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(body), ""

    def statement(self, word: str, rest: str) -> Any:
        if word == "for" and (found := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
            return Loop(found[1], self.expression(found[2]), self.block("endfor")[0])
        if word == "set" and (found := re.fullmatch(r"([A-Za-z_]\w*)\s*=(?!=)(.+)", rest, re.DOTALL)):
            return Assign(found[1], self.expression(found[2]))
        if word == "if":
            return self.choice(rest)
        if word == "generation" and not rest:
            return Generation(self.block("endgeneration")[0])
        raise TemplateError(f"unknown tag {word} {rest}".rstrip())

    def choice(self, condition: str) -> Choose:
        then, end = self.block("elif", "else", "endif")
        otherwise: tuple = ()
        if end.startswith("elif"):
            otherwise = (self.choice(end[4:]),)
        elif end == "else":
            otherwise, _ = self.block("endif")
        return Choose(self.expression(condition), then, otherwise)


def functions(filters: Filters) -> dict[str, Callable]:
    return {
        "==": lambda a, b: a == b,
        "!=": lambda a, b: a != b,
        "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else shown(a) + shown(b),
        "not": lambda a: not a,
        "and": lambda a, b: a and b,
        "or": lambda a, b: a or b,
        "field": lambda a, b: a.get(b) if isinstance(a, Mapping) else None,
        **{f"|{name}": f for name, f in filters.items()},
    }


def shown(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


def fold(node: Any, known: Mapping[str, Callable]) -> Any:
    """The same tree with constant parts worked out."""
    if isinstance(node, Apply):
        parts = tuple(fold(p, known) for p in node.parts)
        if all(isinstance(p, Constant) for p in parts):
            return Constant(known[node.what](*(p.value for p in parts)))
        return Apply(node.what, parts)
    if isinstance(node, Show):
        value = fold(node.value, known)
        return Show(Constant(shown(value.value)) if isinstance(value, Constant) else value)
    if isinstance(node, Choose):
        return Choose(fold(node.condition, known), fold_all(node.then, known), fold_all(node.otherwise, known))
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.items, known), fold_all(node.body, known))
    if isinstance(node, Assign):
        return Assign(node.name, fold(node.value, known))
    return Generation(fold_all(node.body, known)) if isinstance(node, Generation) else node


def fold_all(nodes: tuple, known: Mapping[str, Callable]) -> tuple:
    """Fold statements, drop branches never taken and join neighbouring texts."""
    out: list = []
    for node in (fold(n, known) for n in nodes):
        taken = [node]
        if isinstance(node, Choose) and isinstance(node.condition, Constant):
            taken = list(node.then if node.condition.value else node.otherwise)
        for x in taken:
            texts = [y for y in (out[-1] if out else None, x) if isinstance(y, Show) and isinstance(y.value, Constant)]
            if len(texts) == 2:
                out[-1] = Show(Constant(texts[0].value.value + texts[1].value.value))
            else:
                out.append(x)
    return tuple(out)


def value_of(node: Any, known: Mapping[str, Callable]) -> Callable[[Scope], Any]:
    """A closure that works out an expression."""
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    parts = [value_of(p, known) for p in node.parts]
    if node.what in ("and", "or"):
        first, second = parts
        if node.what == "and":
            return lambda scope: first(scope) and second(scope)
        return lambda scope: first(scope) or second(scope)
    function = known[node.what]
    if len(parts) == 1:
        only = parts[0]
        return lambda scope: function(only(scope))
    left, right = parts
    return lambda scope: function(left(scope), right(scope))


def writer_of(nodes: tuple, known: Mapping[str, Callable]) -> Callable[[Scope, Output], None]:
    """A closure that renders statements."""
    steps = [_writer(node, known) for node in nodes]

    def run(scope: Scope, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _writer(node: Any, known: Mapping[str, Callable]) -> Callable[[Scope, Output], None]:
    if isinstance(node, Show) and isinstance(node.value, Constant):
        return lambda scope, out, text=node.value.value: out.write(text)
    if isinstance(node, Show):
        value = value_of(node.value, known)
        return lambda scope, out: out.write(shown(value(scope)))
    if isinstance(node, Choose):
        condition, then, otherwise = value_of(node.condition, known), writer_of(node.then, known), writer_of(node.otherwise, known)
        return lambda scope, out: (then if condition(scope) else otherwise)(scope, out)
    if isinstance(node, Assign):
        assigned = value_of(node.value, known)
        return lambda scope, out, name=node.name: scope.__setitem__(name, assigned(scope))
    body = writer_of(node.body, known)
    if isinstance(node, Generation):
        def generation(scope: Scope, out: Output) -> None:
            begin = out.length
            body(scope, out)
            out.spans.append((begin, out.length))

        return generation
    items = value_of(node.items, known)

    def loop(scope: Scope, out: Output) -> None:
        every = items(scope) or ()
        for i, item in enumerate(every):
            scope[node.name] = item
            scope["loop"] = {"index": i + 1, "first": i == 0, "last": i == len(every) - 1}
            body(scope, out)

    return loop


def compile_template(source: str, filters: Filters) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from variables to the rendered text and its generation spans."""
    known = functions(filters)
    write = writer_of(fold_all(TemplateParser(source, filters).block()[0], known), known)

    def render(variables: Scope) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(dict(variables), out)
        return "".join(out.parts), out.spans

    return render
