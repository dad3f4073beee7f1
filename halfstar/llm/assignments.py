"""A lenient lexer for assignments in source code and configuration files.

It recognizes `name = value`, `name: value`, `:=`, `=>`, `+=`, quoted and subscripted keys, type
annotations and XML elements anywhere in a text, in a single pass.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

_ASSIGNMENT_TARGET = re.compile(
    r"""(?<![\w.$-]) (?P<name>[\w.$-]++) ["']? \]?
        (?: :[ ]? [A-Za-z][\w.\[\]]*+ (?=[ ]=) )?
        [ \t]*+ (?P<operator> := | => | \+= | =(?!=) | :(?!:|//) ) [ \t]*+
      | <(?P<element>[\w.-]++)> (?P<content>[^<>\n]++) </(?P=element)>""",
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""[bfru]{0,2} (?P<quote>\"{3}|'{3}|["'`]) (?P<quoted>(?:\\.|(?!(?P=quote)).)*+) (?P=quote)
      | \$\{? (?P<variable>[A-Za-z_][\w.]*+) \}?
      | (?P<bare>[^\s"'`,;&(){}\[\]<>]++) (?P<call>[(\[])?""",
    re.VERBOSE | re.ASCII,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\|\||\.(?=[ "'$])|(?=["']))[ \t]*+""")
_INTERPOLATION = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)", re.ASCII)
_IDENTIFIER_PATH = re.compile(r"[A-Za-z]*+(?:[._][A-Za-z]*+)++")


@dataclass(frozen=True)
class Literal:
    """The start and end offsets of a literal in the text, excluding its quotes."""

    start: int
    end: int
    quoted: bool


@dataclass
class Assignment:
    """A target name, the literals in its value, and the indices of assignments it references."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order, resolving each reference to its latest prior assignment."""
    assignments, index_by_name, pos = [], {}, 0
    while target := _ASSIGNMENT_TARGET.search(text, pos):
        assignment = Assignment((target["name"] or target["element"]).lstrip("$-"))
        pos = target.end()
        if target["element"]:
            assignment.literals.append(Literal(*target.span("content"), quoted=True))
        else:
            if target["operator"] == "+=" and assignment.name in index_by_name:
                assignment.sources.append(index_by_name[assignment.name])
            pos = _parse_value(text, pos, index_by_name, assignment)
        index_by_name[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _parse_value(
    text: str, pos: int, index_by_name: Mapping[str, int], assignment: Assignment
) -> int:
    """Parse concatenated terms into `assignment` and return the offset to resume scanning from."""
    resume_pos = pos
    while term := _TERM.match(text, pos):
        resume_pos = term.end()
        if term["quote"]:
            # Resume inside the string, which may contain assignments (e.g. a connection string).
            resume_pos = term.start("quoted")
            names = [
                braced or plain
                for braced, plain in _INTERPOLATION.findall(term["quoted"])
            ]
            if _INTERPOLATION.sub("", term["quoted"]):
                assignment.literals.append(Literal(*term.span("quoted"), quoted=True))
        else:
            names = [term["variable"] or term["bare"]]
            is_code = (
                term["variable"] or term["call"] or _IDENTIFIER_PATH.fullmatch(names[0])
            )
            if not is_code and names[0] not in index_by_name:
                assignment.literals.append(Literal(*term.span("bare"), quoted=False))
        assignment.sources += [
            index_by_name[name] for name in names if name in index_by_name
        ]
        concat_op = _CONCAT_OPERATOR.match(text, term.end())
        if not concat_op or not (term["quote"] or concat_op[0].strip()):
            break
        pos = concat_op.end()
    return resume_pos
