"""Extract assignments of literals to names from source code and configuration, with constant propagation.

The lexer is language-agnostic. It matches the assignment syntax common to Python, JavaScript, Go, Java, PHP,
shell, Dockerfiles, JSON, YAML, TOML, INI and XML anywhere in a text, and parses the value as a sequence of
literals and identifiers. Strings are only lexed within values, so an apostrophe in prose does not break parsing.
Setter calls, `name`/`value` entries and passwords in URLs are also treated as assignments.
"""

from __future__ import annotations

import re
import string
from collections import ChainMap
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

# Matches the start of an assignment. Each alternative captures the name and ends where the value begins.
_ASSIGNMENT_TARGET_RE = re.compile(
    r"""
      ["'<]?(?<![\w.:-])(?:[Nn]ame|[Kk]ey)["']? [ \t]* [:=>] [ \t]* ["']?(?P<entry>[\w.:-]+)(?:["']|</\w+>|\s)
      [\s,]* ["'<]?[Vv]alue["']? [ \t]* [:=>] [ \t]*
    | \b(?:define|option|config|(?:[Ss]et|[Pp]ut)\w*) \(\s* ["'](?P<argument>[\w.:-]+)["'] \s*,\s*
    | \b(?:[Ss]et|[Ww]ith) (?P<setter>[A-Z_]\w*) \(\s* (?!\w+[ \t]*[=:])
    | ["'](?P<quoted>[\w$@.\- ]+)["']\]? [ \t]* (?:=>|=(?!=)|:) \s*
    | (?:\b(?:ENV|ARG|define)[ \t]+|(?<![\w-])--) (?P<declared>[A-Za-z_][\w-]*) [ \t]+ (?![=:-])
    | <(?P<element>[A-Za-z_][\w.-]*)> (?=[^<>\s]+</)
    | (?<![\w.-]) (?:--?)? (?P<plain>[A-Za-z_][\w.-]*)
      (?:[ \t]*:[ \t]*&?[A-Za-z_][\w\[\]<>.]*(?=[ \t]+=[ \t]))? [ \t]* (?::=|=>|=(?!=)|:(?![:/])) [ \t]*
    """,
    re.VERBOSE | re.ASCII,
)
# Matches one term of a value: a string literal, the start of a string or indented block, an environment lookup with a
# default, or an unquoted token.
_TERM_RE = re.compile(
    r"""
      [A-Za-z@$]{0,2} (?:\"{3}(?P<long>[^"]*)\"{3} | '{3}(?P<tall>[^']*)'{3} | `(?P<back>[^`]*)` | (?P<quote>["']))
    | [|>][+-]? [ \t]*\r?\n (?P<indent>[ \t]+) (?=\S)
    | (?P<default>[\w.]*(?:[Gg]et[Ee]nv|get|getProperty|fetch)\(\s*["'][\w.-]+["']\s*,\s*)
    | (?P<bare>\$\{[\w.]+\} | [^\s"'`,;()<>\[\]{}&]+)
    """,
    re.VERBOSE | re.ASCII,
)
_STRING_BODY_RE_BY_QUOTE = {
    quote: re.compile(rf"[^{quote}\\\n]*(?:\\.[^{quote}\\\n]*)*") for quote in "\"'"
}
_OPERATOR_RE = re.compile(
    r"[ \t]*(?:\+|\|\||\?\?|\.\.?(?=\s)|or(?=\s))\s*|[ \t]*(?=[\"'])"
)
# Within parentheses, strings are concatenated across lines.
_GROUP_START_RE = re.compile(r"""\(\s*(?=[A-Za-z]{0,2}["'])""")
_GROUP_CONCAT_RE = re.compile(r"""\s*(?:\+\s*|(?=[A-Za-z]{0,2}["']))""")
_URL_PASSWORD_RE = re.compile(r"""://[^\s:/?#@"']*:([^\s/?#@"']+)@""")
_PLACEHOLDER_RE = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)|%\((\w+)\)s", re.ASCII)
# Repeated self-concatenation can grow a value exponentially; its exact length is irrelevant well below this cap.
_MAX_VALUE_LENGTH = 2**20
_ESCAPED_QUOTE_RE = re.compile(r"""\\([\\"'])""")
_IDENTIFIER_CHARS = string.ascii_letters + string.digits + "_"


@dataclass(eq=False)
class AssignedValue:
    """The value bound to a name: the spans of its own literals, and the earlier values it references."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    sources: list[AssignedValue] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)
    quoted: bool = False

    def add_literal(self, literal: str, span: tuple[int, int], quoted: bool) -> None:
        if literal:
            self.spans.append(span)
            self._grow(len(literal), set(literal), quoted)

    def add_constant(self, source: AssignedValue) -> None:
        self.sources.append(source)
        self._grow(source.length, source.characters, source.quoted)

    def _grow(self, length: int, characters: set[str], quoted: bool) -> None:
        self.length = min(self.length + length, _MAX_VALUE_LENGTH)
        self.characters |= characters
        self.quoted |= quoted


def parse_assignments(text: str) -> Iterator[tuple[str, AssignedValue]]:
    """Yield (name, value) pairs in order, for names of any length. A reference resolves to its latest assignment.

    String literals are parsed recursively to any depth, since a connection string or an embedded file can contain
    assignments of its own. URL passwords are yielded last, under the name `password`.
    """
    root_scope = _ScopeParser(text, range(len(text) + 1), ChainMap())
    scope_stack = [root_scope]
    while scope_stack:
        if assignment := scope_stack[-1].next_assignment():
            name, value, nested_scopes = assignment
            yield name, value
            scope_stack += reversed(nested_scopes)
        else:
            scope_stack.pop()
    for url_match in _URL_PASSWORD_RE.finditer(text):
        root_scope.add_template(
            value := AssignedValue(), *url_match.span(1), quoted=True
        )
        yield "password", value


@dataclass
class _ScopeParser:
    """Single-pass, left-to-right parser for a text or a string literal nested within it."""

    text: str
    # Offset in the outermost text of each character, plus the end offset.
    places: Sequence[int]
    constants: ChainMap[str, AssignedValue]
    # Indentation of the innermost enclosing block. Nested blocks must be indented further.
    indent: int = 0
    position: int = 0
    # For each quote character, the end offset of the last line found to have no closing quote.
    unclosed_until: dict[str, int] = field(default_factory=dict)

    def next_assignment(self) -> tuple[str, AssignedValue, list[_ScopeParser]] | None:
        """Return the next name, its value, and a nested scope for each string literal in that value."""
        if not (target := _ASSIGNMENT_TARGET_RE.search(self.text, self.position)):
            return None
        name, self.position = target[target.lastgroup], target.end()
        value, nested_scopes = self._value()
        self.constants[name] = self.constants[name.rpartition(".")[2]] = value
        return name, value, nested_scopes

    def _value(self) -> tuple[AssignedValue, list[_ScopeParser]]:
        text = self.text
        value = AssignedValue()
        nested_scopes = []
        operator_re = _OPERATOR_RE
        if group_start := _GROUP_START_RE.match(text, self.position):
            self.position, operator_re = group_start.end(), _GROUP_CONCAT_RE
        while (term := _TERM_RE.match(text, self.position)) and (
            bounds := self._extent(term)
        ):
            (start, end, self.position), term_type = bounds, term.lastgroup
            if term_type == "default":
                continue
            if term_type != "bare":
                nested_scopes.append(
                    self._inner(
                        start, end, term_type == "quote", len(term["indent"] or "")
                    )
                )
                self.add_template(value, start, end, quoted=True)
            elif text.startswith(("(", "["), end):
                # Resume scanning at the name of the called function, which may be a setter.
                self.position = start + len(term[term_type].rstrip(_IDENTIFIER_CHARS))
                break
            elif term[term_type] in self.constants:
                value.add_constant(self.constants[term[term_type]])
            else:
                self.add_template(value, start, end, quoted=False)
            if not (operator_match := operator_re.match(text, self.position)):
                break
            self.position = operator_match.end()
        return value, nested_scopes

    def _extent(self, term: re.Match) -> tuple[int, int, int] | None:
        """Return (content start, content end, term end), or None for an unterminated string or under-indented block."""
        start = term.end()
        if quote := term["quote"]:
            if start <= self.unclosed_until.get(quote, -1):
                return None
            end = _STRING_BODY_RE_BY_QUOTE[quote].match(self.text, start).end()
            if self.text.startswith(quote, end):
                return start, end, end + 1
            self.unclosed_until[quote] = end
            return None
        if indent := term["indent"]:
            if len(indent) <= self.indent:
                return None
            end = self.text.find("\n", start)
            while end >= 0 and self.text.startswith(indent, end + 1):
                end = self.text.find("\n", end + 1)
            end = len(self.text) if end < 0 else end - (self.text[end - 1] == "\r")
            return start, end, end
        return *term.span(term.lastgroup), start

    def _inner(
        self, start: int, end: int, has_escapes: bool, indent: int
    ) -> _ScopeParser:
        text, offsets = self.text[start:end], self.places[start : end + 1]
        if has_escapes and (
            escaped_indices := {
                match.start(1) for match in _ESCAPED_QUOTE_RE.finditer(text)
            }
        ):
            text, offsets = _ESCAPED_QUOTE_RE.sub(r"\1", text), [
                offset for i, offset in enumerate(offsets) if i not in escaped_indices
            ]
        return _ScopeParser(
            text, offsets, self.constants.new_child(), max(indent, self.indent)
        )

    def add_template(
        self, value: AssignedValue, start: int, end: int, quoted: bool
    ) -> None:
        """Add a literal, resolving placeholders to constants. Unresolved bracketed or standalone ones add nothing."""

        def flush_literal(literal_end: int) -> None:
            value.add_literal(
                self.text[start:literal_end],
                (self.places[start], self.places[literal_end]),
                quoted,
            )

        for placeholder in _PLACEHOLDER_RE.finditer(self.text, start, end):
            constant = self.constants.get(placeholder[placeholder.lastindex])
            if (
                constant
                or placeholder.lastindex != 2
                or placeholder.span() == (start, end)
            ):
                flush_literal(placeholder.start())
                value.add_constant(constant or AssignedValue())
                start = placeholder.end()
        flush_literal(end)
