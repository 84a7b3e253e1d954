"""A small template language for conversations, compiled to Python closures.

``{{ expression }}`` prints a value, ``{% for x in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}``, ``{% set x = expression %}`` and their ends work
as usual, and ``{% generation %}`` marks what a model should learn to write.  A
``-`` inside of a brace strips the white space beside it.  Expressions know
strings, whole numbers, ``true``, ``false``, ``none``, names, ``a.b``,
``a['b']``, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, brackets and
``| filter``.

Templates are safe to take from anyone: they reach only the values and filters
given to them, by dictionary key or list position, and call nothing else.
Parts that don't depend on values are computed once, when compiling.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

TAG = re.compile(r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+|.\[\]()]))""")
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
CONSTANTS = {"true": True, "false": False, "none": None}

Scope = dict[str, Any]


class TemplateError(ValueError):
    """The template's text can't be compiled."""


class Output:
    """Pieces of text, and which ranges of it (in characters) are to be learned."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class Constant:
    """An expression or a part of a template that needs no values."""

    def __init__(self, value: Any):
        self.value = value

    def __call__(self, scope: Scope) -> Any:
        return self.value


def _fold(function: Callable, *parts: Callable) -> Callable:
    """Apply ``function`` to the parts' values: now if all are constant, else whenever called."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(function(*(part.value for part in parts)))
    return lambda scope: function(*(part(scope) for part in parts))


def _variable(name: str) -> Callable:
    return lambda scope: scope.get(name)


def _item(value: Any, key: Any) -> Any:
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, Sequence) and not isinstance(value, str) and isinstance(key, int) and -len(value) <= key < len(value):
        return value[key]
    return None


def _plus(a: Any, b: Any) -> Any:
    return a + b if isinstance(a, int) and isinstance(b, int) else _printed(a) + _printed(b)


def _printed(value: Any) -> str:
    return "" if value is None else str(value)


class Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, text: str, filters: Mapping[str, Callable]):
        self.tokens, self.filters, at = [], filters, 0
        text = text.strip()
        while at < len(text):
            if not (m := TOKEN.match(text, at)):
                raise TemplateError(f"can't read {text[at:]!r}")
            self.tokens.append(m.groups())
            at = m.end()
        self.at = 0

    def whole(self) -> Callable:
        found = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self._next()!r}")
        return found

    def _next(self) -> str | None:
        return next((x for x in self.tokens[self.at] if x is not None), None) if self.at < len(self.tokens) else None

    def _take(self, *symbols: str) -> str | None:
        """The next token if it is one of these operators or words."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] is None and (found := self._next()) in symbols:
            self.at += 1
            return found
        return None

    def _need(self, symbol: str) -> None:
        if not self._take(symbol):
            raise TemplateError(f"{symbol} expected before {self._next()!r}")

    def either(self) -> Callable:
        left = self.both()
        while self._take("or"):
            a, b = left, self.both()
            left = _fold(lambda x, y: x or y, a, b)
        return left

    def both(self) -> Callable:
        left = self.negated()
        while self._take("and"):
            a, b = left, self.negated()
            left = _fold(lambda x, y: x and y, a, b)
        return left

    def negated(self) -> Callable:
        return _fold(lambda x: not x, self.negated()) if self._take("not") else self.compared()

    def compared(self) -> Callable:
        left = self.sum()
        while sign := self._take("==", "!="):
            left = _fold((lambda x, y: x == y) if sign == "==" else (lambda x, y: x != y), left, self.sum())
        return left

    def sum(self) -> Callable:
        left = self.filtered()
        while self._take("+"):
            left = _fold(_plus, left, self.filtered())
        return left

    def filtered(self) -> Callable:
        value = self.value()
        while self._take("|"):
            name = self._next()
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            self.at += 1
            value = _fold(self.filters[name], value)
        return value

    def value(self) -> Callable:
        if self._take("("):
            found = self.either()
            self._need(")")
        else:
            if self.at >= len(self.tokens):
                raise TemplateError("an expression ends too early")
            string, number, name, sign = self.tokens[self.at]
            self.at += 1
            if sign:
                raise TemplateError(f"unexpected {sign!r}")
            if string is not None:
                found = Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), string[1:-1], flags=re.DOTALL))
            elif number is not None:
                found = Constant(int(number))
            elif name in CONSTANTS:
                found = Constant(CONSTANTS[name])
            else:
                found = _variable(name)
        while sign := self._take(".", "["):
            if sign == ".":
                key = Constant(self._next())
                if self.at >= len(self.tokens) or self.tokens[self.at][2] is None:
                    raise TemplateError("a name is needed after a dot")
                self.at += 1
            else:
                key = self.either()
                self._need("]")
            found = _fold(_item, found, key)
        return found


class Template:
    """A compiled template; ``filters`` are the functions it may name behind a ``|``."""

    def __init__(self, source: str, filters: Mapping[str, Callable] | None = None):
        self.filters, self.parts = filters or {}, self._split(source)
        self.body, end = self._block(())
        if end:
            raise TemplateError(f"{end} without a beginning")

    def render(self, values: Mapping[str, Any]) -> Output:
        out = Output()
        self.body(dict(values), out)
        return out

    @staticmethod
    def _split(source: str) -> list[tuple[str, str]]:
        """Plain text, expressions and statements, in reverse."""
        parts, at, strip = [], 0, False
        for m in TAG.finditer(source):
            text = source[at:m.start()]
            text = text.lstrip() if strip else text
            parts.append(("text", text.rstrip() if m[1] or m[4] else text))
            parts.append(("print", m[2]) if m[2] is not None else ("statement", m[5].strip()))
            at, strip = m.end(), bool(m[3] or m[6])
        parts.append(("text", source[at:].lstrip() if strip else source[at:]))
        return [part for part in parts if part[0] != "text" or part[1]][::-1]

    def _expression(self, text: str) -> Callable:
        return Expression(text, self.filters).whole()

    def _block(self, ends: tuple[str, ...]) -> tuple[Callable, str]:
        """Compile up to a statement that begins with one of ``ends``; neighbouring constant texts become one."""
        steps: list[str | Callable] = []
        while self.parts:
            kind, text = self.parts.pop()
            if kind == "statement":
                word, _, rest = text.partition(" ")
                if word in ends:
                    return _sequence(steps), text
                if word not in ("for", "if", "set", "generation"):
                    raise TemplateError(f"unexpected statement {text!r}")
                steps.append(getattr(self, f"_{word}")(rest))
            elif kind == "print" and not isinstance(value := self._expression(text), Constant):
                steps.append(_printer(value))
            else:
                text = text if kind == "text" else _printed(value.value)
                if steps and isinstance(steps[-1], str):
                    steps[-1] += text
                else:
                    steps.append(text)
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return _sequence(steps), ""

    def _for(self, head: str) -> Callable:
        if not (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", head.strip(), re.DOTALL)):
            raise TemplateError(f"can't read the loop {head!r}")
        name, items = m[1], self._expression(m[2])
        body, _ = self._block(("endfor",))

        def run(scope: Scope, out: Output) -> None:
            found = items(scope) or ()
            for i, value in enumerate(found):
                body(scope | {name: value, "loop": {"index0": i, "index": i + 1, "first": i == 0, "last": i == len(found) - 1}}, out)

        return run

    def _if(self, head: str) -> Callable:
        condition = self._expression(head)
        then, end = self._block(("elif", "else", "endif"))
        if end.startswith("elif"):
            otherwise = self._if(end[4:])
        elif end == "else":
            otherwise, _ = self._block(("endif",))
        else:
            otherwise = _sequence([])
        if isinstance(condition, Constant):
            return then if condition.value else otherwise
        return lambda scope, out: then(scope, out) if condition(scope) else otherwise(scope, out)

    def _set(self, head: str) -> Callable:
        name, sign, value = head.partition("=")
        if not sign or not name.strip().isidentifier():
            raise TemplateError(f"can't read the assignment {head!r}")
        name, value = name.strip(), self._expression(value)
        return lambda scope, out: scope.__setitem__(name, value(scope))

    def _generation(self, _: str) -> Callable:
        body, _ = self._block(("endgeneration",))

        def run(scope: Scope, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return run


def _printer(value: Callable) -> Callable:
    return lambda scope, out: out.write(_printed(value(scope)))


def _sequence(steps: list[str | Callable]) -> Callable:
    compiled = [_printer(Constant(step)) if isinstance(step, str) else step for step in steps]
    if len(compiled) == 1:
        return compiled[0]

    def run(scope: Scope, out: Output) -> None:
        for step in compiled:
            step(scope, out)

    return run
