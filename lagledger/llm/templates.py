"""Chat template compiler: parses source to an AST, folds constants, and compiles the result to Python closures.

The language supports ``{{ expression }}``, ``{# comment #}`` and the tags ``if``/``elif``/``else``,
``set name = value``, ``generation`` (which marks the training targets) and ``for message in messages``. A ``-`` inside
a delimiter strips adjacent whitespace. Expressions are a subset of Python's: literals, names, fields, indexing,
comparisons, ``and``/``or``/``not``, ``+``, ``-``, ``%``, ``a if b else c``, and calls to ``FUNCTIONS``.

Templates are sandboxed by construction: nothing is passed to ``eval``, field access is always a dict lookup, and the
only loop allowed is the top-level loop over the messages. Variables set in the loop are scoped to one iteration, so
any chunk of a conversation can be rendered independently.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

MESSAGES = "messages"
MESSAGE_COUNT = "message_count"
LOOP = "loop"
# Cap string length, since repeating ``set x = x + x`` grows a string exponentially.
MAX_VALUE_LENGTH = 1 << 27


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox, or calls ``raise_exception``."""


def _raise_template_error(message: str) -> None:
    raise TemplateError(message)


def _add(left: Any, right: Any) -> Any:
    if (
        isinstance(left, str)
        and len(left) + len(right) <= MAX_VALUE_LENGTH
        or isinstance(left, int)
    ):
        return left + right
    raise TemplateError(
        f"only numbers and strings of up to {MAX_VALUE_LENGTH} characters can be added"
    )


FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "length": len,
    "raise_exception": _raise_template_error,
}
_OPERATORS = {
    ast.Add: _add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_TAG = re.compile(
    r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}|\{#(-?)(.*?)(-?)#\}", re.DOTALL
)


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: tuple["Expression", ...]


class Conditional(NamedTuple):
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


class Emit(NamedTuple):
    value: "Expression"


class Assign(NamedTuple):
    name: str
    value: "Expression"


class If(NamedTuple):
    test: "Expression"
    then: list["Statement"]
    otherwise: list["Statement"]


class Generation(NamedTuple):
    body: list["Statement"]


class Loop(NamedTuple):
    name: str
    body: list["Statement"]


Expression = Constant | Name | Call | Conditional
Statement = Emit | Assign | If | Generation | Loop


class RenderedText(NamedTuple):
    """Rendered text with the start and end offsets, in code points, of each ``generation`` block."""

    text: str
    spans: list[tuple[int, int]]


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Callable[..., RenderedText]:
    """Compile a template into ``render(messages, first=0, total=None)``.

    Messages are dicts, and may be a chunk starting at index ``first`` of a conversation with ``total`` messages.
    Content before the loop is rendered with the first chunk, and content after it with the last. In addition to
    ``constants``, a template can use ``message_count``, and ``loop.index0``, ``.index``, ``.first`` and ``.last``.
    """
    tree = parse_template(source)
    if sum(isinstance(statement, Loop) for statement in tree) != 1:
        raise TemplateError(f"a template needs exactly one loop over {MESSAGES}")
    global_vars = {"true": True, "false": False, "none": None, **(constants or {})}
    run = _compile_block(
        fold_constants(
            tree,
            {
                MESSAGE_COUNT: Name(MESSAGE_COUNT),
                **{k: Constant(v) for k, v in global_vars.items()},
            },
        )
    )

    def render(
        messages: Sequence[dict], first: int = 0, total: int | None = None
    ) -> RenderedText:
        output = _RenderBuffer(
            messages, first, first + len(messages) if total is None else total
        )
        run({**global_vars, MESSAGE_COUNT: output.total}, output)
        return RenderedText("".join(output.parts), output.spans)

    return render


def parse_template(source: str) -> list[Statement]:
    """Parse template source into an AST."""
    tokens = _tokens(source)

    def parse_block(*end_tags: str) -> tuple[list[Statement], str, str]:
        body = []
        for tag, content in tokens:
            if tag in end_tags:
                return body, tag, content
            body.append(parse_statement(tag, content, top_level=not end_tags))
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return body, "", ""

    def parse_statement(tag: str, content: str, top_level: bool = False) -> Statement:
        if tag in ("<text>", "<value>"):
            return Emit(
                Constant(content) if tag == "<text>" else _parse_expression(content)
            )
        if tag == "if":
            then, end_tag, elif_test = parse_block("elif", "else", "endif")
            otherwise = (
                [parse_statement("if", elif_test)]
                if end_tag == "elif"
                else parse_block("endif")[0] if end_tag == "else" else []
            )
            return If(_parse_expression(content), then, otherwise)
        if tag == "generation":
            return Generation(parse_block("endgeneration")[0])
        if tag == "set" and (
            tag_match := re.fullmatch(r"(\w+)\s*=(.+)", content, re.DOTALL)
        ):
            return Assign(tag_match[1], _parse_expression(tag_match[2]))
        if (
            tag == "for"
            and top_level
            and (tag_match := re.fullmatch(rf"(\w+)\s+in\s+{MESSAGES}", content))
        ):
            return Loop(tag_match[1], parse_block("endfor")[0])
        raise TemplateError(f"unexpected tag: {tag} {content}")

    return parse_block()[0]


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    position, trim_next = 0, False
    for tag_match in _TAG.finditer(f"{source}{{##}}"):
        trim_before, content, trim_after = (
            group for group in tag_match.groups() if group is not None
        )
        text = source[position : tag_match.start()]
        if (
            re.search(r"\{[{%]", text)
            or tag_match.start() < len(source) < tag_match.end()
        ):
            raise TemplateError("a tag is not closed")
        text = text.lstrip() if trim_next else text
        yield "<text>", text.rstrip() if trim_before else text
        if tag_match[0].startswith("{{"):
            yield "<value>", content
        elif tag_match[0].startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content.strip(), re.DOTALL).groups()
        position = tag_match.end()
        trim_next = bool(trim_after)


def _parse_expression(source: str) -> Expression:
    def convert(node: ast.AST) -> Expression:
        match node:
            case ast.Constant(str() | int() | None):
                return Constant(node.value)
            case ast.Name(name):
                return Name(name)
            case ast.List(items) | ast.Tuple(items) if all(
                isinstance(item, ast.Constant) for item in items
            ):
                return Constant(tuple(item.value for item in items))
            case ast.Attribute(value, field):
                return Call(operator.getitem, (convert(value), Constant(field)))
            case ast.Subscript(value, index):
                return Call(operator.getitem, (convert(value), convert(index)))
            case ast.Call(ast.Name(name), arguments, []) if name in FUNCTIONS:
                return Call(FUNCTIONS[name], tuple(map(convert, arguments)))
            case ast.UnaryOp(op, value) if type(op) in _OPERATORS:
                return Call(_OPERATORS[type(op)], (convert(value),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Call(_OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
            case ast.BoolOp(op, [first, *others]):
                rest = Call(
                    bool,
                    (convert(ast.BoolOp(op, others) if others[1:] else others[0]),),
                )
                branches = (
                    (rest, Constant(False))
                    if isinstance(op, ast.And)
                    else (Constant(True), rest)
                )
                return Conditional(convert(first), *branches)
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    try:
        return convert(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"malformed expression: {source}") from error


def fold_constants(
    statements: list[Statement], scope: dict[str, Expression]
) -> list[Statement]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text literals.

    ``scope`` maps each defined name to its ``Constant``, or else to its ``Name`` node. Assignments update it in place.
    """
    folded: list[Statement] = []
    for statement in (
        result for original in statements for result in _fold_statement(original, scope)
    ):
        match folded[-1:], statement:
            case _, Emit(Constant("" | None)):
                pass
            case [Emit(Constant(previous))], Emit(Constant(current)):
                folded[-1] = Emit(Constant(f"{previous}{current}"))
            case _:
                folded.append(statement)
    return folded


def _fold_statement(
    statement: Statement, scope: dict[str, Expression]
) -> list[Statement]:
    match statement:
        case Emit(value):
            return [Emit(_fold_expression(value, scope))]
        case Assign(name, value):
            value = _fold_expression(value, scope)
            scope[name] = value if isinstance(value, Constant) else Name(name)
            return [Assign(name, value)]
        case Generation(body):
            return [Generation(fold_constants(body, scope))]
        case Loop(name, body):
            return [
                Loop(
                    name,
                    fold_constants(body, {**scope, name: Name(name), LOOP: Name(LOOP)}),
                )
            ]
    test = _fold_expression(statement.test, scope)
    if isinstance(test, Constant):
        return fold_constants(
            statement.then if test.value else statement.otherwise, scope
        )
    then_scope, else_scope = dict(scope), dict(scope)
    folded = If(
        test,
        fold_constants(statement.then, then_scope),
        fold_constants(statement.otherwise, else_scope),
    )
    scope.update(
        {
            name: Name(name)
            for name in then_scope.keys() & else_scope.keys()
            if then_scope[name] is not else_scope[name]
        }
    )
    return [folded]


def _fold_expression(
    expression: Expression, scope: dict[str, Expression]
) -> Expression:
    match expression:
        case Name(name):
            return (
                scope[name]
                if name in scope
                else _raise_template_error(f"{name} is not defined")
            )
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, scope)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, scope)
            return Conditional(
                test, _fold_expression(then, scope), _fold_expression(otherwise, scope)
            )
        case Call(function, arguments):
            arguments = tuple(
                _fold_expression(argument, scope) for argument in arguments
            )
            if function is _raise_template_error or not all(
                isinstance(argument, Constant) for argument in arguments
            ):
                return Call(function, arguments)
            return Constant(_call(function, [argument.value for argument in arguments]))
    return expression


def _call(function: Callable, arguments: list) -> Any:
    try:
        return function(*arguments)
    except (TypeError, LookupError, ArithmeticError) as error:
        raise TemplateError(f"an expression failed: {error!r}") from error


class _RenderBuffer:
    """Output buffer for one chunk of a conversation. ``muted`` suppresses text that belongs to another chunk."""

    def __init__(self, messages: Sequence[dict], first: int, total: int):
        self.messages = messages
        self.first = first
        self.total = total
        self.parts = []
        self.spans = []
        self.length = 0
        self.muted = first > 0

    def write(self, value: Any) -> None:
        if not self.muted and value is not None:
            self.parts.append(str(value))
            self.length += len(self.parts[-1])


def _compile_block(
    statements: list[Statement],
) -> Callable[[dict, _RenderBuffer], None]:
    actions = list(map(_compile_statement, statements))

    def run(context: dict, output: _RenderBuffer) -> None:
        for action in actions:
            action(context, output)

    return run


def _compile_statement(statement: Statement) -> Callable[[dict, _RenderBuffer], None]:
    def render_generation(context: dict, output: _RenderBuffer) -> None:
        start = output.length
        n_prior_spans = len(output.spans)
        body(context, output)
        if not output.muted:
            output.spans[n_prior_spans:] = [(start, output.length)]

    def render_loop(context: dict, output: _RenderBuffer) -> None:
        output.muted = False
        for index, message in enumerate(output.messages, output.first):
            loop_vars = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == output.total,
            }
            body({**context, statement.name: message, LOOP: loop_vars}, output)
        output.muted = output.first + len(output.messages) < output.total

    match statement:
        case Emit():
            evaluate = _compile_expression(statement.value)
            return lambda context, output: output.write(evaluate(context))
        case Assign(name):
            evaluate = _compile_expression(statement.value)
            return lambda context, output: context.update({name: evaluate(context)})
        case If():
            test = _compile_expression(statement.test)
            then = _compile_block(statement.then)
            otherwise = _compile_block(statement.otherwise)
            return lambda context, output: (then if test(context) else otherwise)(
                context, output
            )
    body = _compile_block(statement.body)
    return render_generation if isinstance(statement, Generation) else render_loop


def _compile_expression(expression: Expression) -> Callable[[dict], Any]:
    match expression:
        case Constant(value):
            return lambda context: value
        case Name(name):
            return operator.itemgetter(name)
        case Call(function):
            arguments = list(map(_compile_expression, expression.arguments))
            return lambda context: _call(
                function, [argument(context) for argument in arguments]
            )
    test, then, otherwise = map(_compile_expression, expression)
    return lambda context: (then if test(context) else otherwise)(context)
