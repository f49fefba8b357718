"""Parse assignments from text that may contain source code or configuration in any language.

Supported forms: `name = value`, `name: value`, `"name": value`, `name := value`,
`name => value`, `name: Type = value`, `table["name"] = value`, `#define name value` and
`<name>value</name>`. A value is one or more quoted strings and bare words, joined by `+` or `.`.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

NAME_PATTERN = r"[A-Za-z_][\w.-]*"
MAX_TARGET_LENGTH = 160

ANCHOR_PATTERN = re.compile(
    rf"<(?P<element>{NAME_PATTERN})>(?P<content>[^<>\n]+)</(?P=element)>"
    rf"|#define[ \t]+(?P<macro>{NAME_PATTERN})"
    r"|(?P<comparison>==+|!=+|<=|>=|::|://)"
    r"|:=|=>|=|:"
)
TARGET_PATTERN = re.compile(rf"(?<![\w.])(?P<name>{NAME_PATTERN})[\"']?\]?[ \t]*\Z")
ANNOTATION_PATTERN = re.compile(
    r"[ \t]*&?(?:str|string|bytes|Final|[A-Z][a-z]+)(?:\[\w+\])?[ \t]+=(?!=)"
)
OPERAND_PATTERN = re.compile(
    r"""[ \t]*(?:\(\s*)?(?:
        [bfru]{0,2}(?P<quote>\"\"\"|'''|["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)
      | (?P<word>(?:\$\{\w+\}|[^\s"'`,;&(){}\[\]<>])+)(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
CONCATENATION_PATTERN = re.compile(r"[ \t]+[+.][ \t]+|[ \t]*\+\s*|[ \t]+(?=[\"'])")
INTERPOLATION_PATTERN = re.compile(r"[$#]?\{(\w+)\}|\$(\w+)|%\((\w+)\)s")


class Operand(NamedTuple):
    """The content of a string literal or a bare word, with its start offset in the text."""

    start: int
    value: str
    quoted: bool

    def references(self) -> list[str]:
        """Return the variable names this operand may reference directly or by interpolation."""
        interpolated = [
            "".join(groups) for groups in INTERPOLATION_PATTERN.findall(self.value)
        ]
        return interpolated if self.quoted else [self.value, *interpolated]


def _parse_operands(text: str, pos: int) -> tuple[list[Operand], int]:
    """Return the operands of the value starting at `pos` and the offset to resume parsing from.

    A call or a subscript ends the value, since its result is not a constant.
    """
    operands = []
    while match := OPERAND_PATTERN.match(text, pos):
        pos = match.end()
        if match["call"]:
            break
        group = "string" if match["quote"] else "word"
        operands.append(Operand(match.start(group), match[group], group == "string"))
        if not (concat_match := CONCATENATION_PATTERN.match(text, pos)):
            break
        pos = concat_match.end()
    return operands, pos


def parse_assignments(text: str) -> Iterator[tuple[str, list[Operand]]]:
    """Yield the target name and value operands of each assignment, in source order."""
    pos = 0
    while anchor := ANCHOR_PATTERN.search(text, pos):
        min_start = max(pos, anchor.start() - MAX_TARGET_LENGTH)
        pos = anchor.end()
        if anchor["element"]:
            yield anchor["element"], [
                Operand(anchor.start("content"), anchor["content"], True)
            ]
        elif anchor["macro"]:
            operands, pos = _parse_operands(text, pos)
            yield anchor["macro"], operands
        elif not anchor["comparison"] and (
            target := TARGET_PATTERN.search(text, min_start, anchor.start())
        ):
            if anchor[0] == ":" and (annotation := ANNOTATION_PATTERN.match(text, pos)):
                pos = annotation.end()
            operands, pos = _parse_operands(text, pos)
            yield target["name"], operands
