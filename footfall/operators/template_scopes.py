"""Resolve the variables in scope at each script tag a page renders, including tags in included or extended templates.

An assignment, ``{% set NAME = "value" %}``, applies from that point on, and its value is interpolated using the
variables assigned so far. An included file is rendered in place with the current scope, then exports any variables
that the including file has not set. An extended layout is rendered with the scope at the end of the extending file,
and exports its variables to all of that file's own tags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import placeholders
from footfall.functions.markup import (
    SCRIPT_TAG_PATTERN,
    TEMPLATE_LINK_PATTERN,
    script_tags,
)
from footfall.operators.references import FILE_COLUMNS
from footfall.primitives.frames import with_pushdown_barrier, union_by_name
from footfall.primitives.graphs import shortest_depths
from footfall.primitives.joins import lookup_join
from footfall.workspace import materialize

_SET = r"""\{%-?\s*+set\s++(\w++)\s*+=\s*+(?<quote>["'])(.*?)\k<quote>\s*+-?%\}"""
# Matches a statement or a script tag. Group 1 captures the statement and is empty for a script tag.
_STATEMENT_OR_TAG = (
    rf"(?=({_SET}|{TEMPLATE_LINK_PATTERN}))\{{%|(?:{SCRIPT_TAG_PATTERN})"
)


def render_script_tags(files: DataFrame) -> DataFrame:
    """Return each script tag with the ``page`` that renders it and the variables in scope (``assigned``).

    A page is a file that no other file includes or extends. A file unreachable from any page, as in an include cycle,
    is treated as its own page. Each tag has one row per page and set of variable values it is rendered with.
    """
    templates = _parse_templates(files)
    included_files = (
        _build_include_edges(templates).filter("source != target").select("source.*")
    )
    rendered = _expand_includes(
        templates.join(included_files, list(FILE_COLUMNS), "left_anti"), templates
    )
    rendered = union_by_name(
        [
            rendered,
            _expand_includes(
                templates.join(rendered, list(FILE_COLUMNS), "left_anti"), templates
            ),
        ]
    )
    return rendered.select(*FILE_COLUMNS, "page", F.inline("tags"))


def _parse_templates(files: DataFrame) -> DataFrame:
    """Parse each file into ordered ``statements``, ``tags`` and the statement count before each tag (``passed``)."""
    tokens = F.regexp_extract_all("content", F.lit(_STATEMENT_OR_TAG), 1)
    tag_positions = F.array_compact(
        F.transform(tokens, lambda token, position: F.when(token == "", position))
    )
    parsed = materialize(
        files.select(
            *FILE_COLUMNS,
            F.transform(F.array_remove(tokens, ""), _parse_statement).alias(
                "statements"
            ),
            script_tags(F.col("content")).alias("tags"),
            F.transform(
                tag_positions, lambda position, tag_index: position - tag_index
            ).alias("passed"),
        ).distinct()
    )
    edge_exports = lookup_join(
        _build_include_edges(parsed),
        _resolve_exports(parsed).withColumnRenamed("node", "source"),
        "source",
    )
    imports_by_file = edge_exports.groupBy("target").agg(
        F.map_from_entries(F.collect_list(F.struct("source.filepath", "exports")))
    )
    return materialize(
        parsed.join(
            imports_by_file.toDF("file", "loans").select("file.*", "loans"),
            list(FILE_COLUMNS),
            "left",
        )
    )


def _parse_statement(text: Column) -> Column:
    is_assignment = text.rlike(rf"\A{_SET}")
    return F.struct(
        F.when(is_assignment, F.regexp_extract(text, _SET, 1)).alias("variable"),
        placeholders.normalize_placeholders(F.regexp_extract(text, _SET, 3)).alias(
            "value"
        ),
        F.when(~is_assignment, F.regexp_extract(text, TEMPLATE_LINK_PATTERN, 1)).alias(
            "path"
        ),
        text.startswith("{% extends").alias("extends"),
    )


def _build_include_edges(templates: DataFrame) -> DataFrame:
    """Return distinct edges from a file (``source``) to each file that includes or extends it (``target``)."""
    paths = F.array_distinct(F.array_compact(F.col("statements.path")))
    return templates.select(*FILE_COLUMNS, F.explode(paths).alias("path")).select(
        F.struct("repository", F.col("path").alias("filepath")).alias("source"),
        F.struct(*FILE_COLUMNS).alias("target"),
    )


def _resolve_exports(templates: DataFrame) -> DataFrame:
    """Return the ``exports`` of each file (``node``): its final assignments, falling back to its nearest dependency's."""
    final_values = F.aggregate(
        "statements", placeholders.empty_value_map(), _apply_assignment
    )
    local_exports = templates.select(
        F.struct(*FILE_COLUMNS).alias("node"),
        F.explode(final_values).alias("variable", "value"),
    )
    return (
        shortest_depths(local_exports, _build_include_edges(templates))
        .groupBy("node", "variable")
        .agg(F.min(F.struct("depth", "value"))["value"].alias("value"))
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias(
                "exports"
            )
        )
    )


def _apply_assignment(values: Column, statement: Column) -> Column:
    binding = F.create_map(
        statement["variable"],
        placeholders.substitute_placeholders(statement["value"], values),
    )
    return F.when(statement["variable"].isNull(), values).otherwise(
        placeholders.merge_value_maps(binding, values)
    )


def _expand_includes(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the ``tags`` of every file reachable from the pages, breadth-first, skipping cyclic includes."""
    frontier = pages.select(*FILE_COLUMNS).withColumns(
        {
            "page": F.col("filepath"),
            "given": placeholders.empty_value_map(),
            "trail": F.array("filepath"),
        }
    )
    levels = []
    while True:
        levels.append(
            materialize(
                _evaluate_statements(lookup_join(frontier, templates, FILE_COLUMNS))
            )
        )
        calls = levels[-1].select("repository", "page", "trail", F.inline("calls"))
        calls = calls.filter(~F.array_contains("trail", F.col("filepath")))
        if calls.isEmpty():
            return union_by_name(levels)
        frontier = (
            calls.groupBy(
                *FILE_COLUMNS,
                "page",
                F.sort_array(F.map_entries("given")).alias("given"),
            )
            .agg(F.array_append(F.min("trail"), F.col("filepath")).alias("trail"))
            .withColumn("given", F.map_from_entries("given"))
        )


def _evaluate_statements(templates: DataFrame) -> DataFrame:
    """Evaluate each file's statements from the ``given`` scope to get the scopes for its ``tags`` and ``calls``."""

    def merge_imports(values: Column, statement: Column, condition: Column) -> Column:
        imported_values = F.when(
            condition, F.try_element_at("loans", statement["path"])
        )
        return F.when(imported_values.isNull(), values).otherwise(
            placeholders.merge_value_maps(values, imported_values)
        )

    def append_scope(scopes: Column, statement: Column) -> Column:
        values = F.element_at(scopes, -1)
        scope_after_include = F.when(
            statement["path"].isNotNull(),
            merge_imports(values, statement, ~statement["extends"]),
        )
        return F.array_append(
            scopes, scope_after_include.otherwise(_apply_assignment(values, statement))
        )

    def attach_scope(tag: Column, scope_index: Column) -> Column:
        local_scope = F.get("scopes", scope_index)
        merged_scope = F.aggregate(
            "statements",
            local_scope,
            lambda values, statement: merge_imports(
                values, statement, statement["extends"]
            ),
        )
        return tag.withField("assigned", merged_scope)

    def build_call(statement: Column, position: Column) -> Column:
        call_scope = F.get(
            "scopes",
            F.when(statement["extends"], F.size("statements")).otherwise(position),
        )
        path = statement["path"]
        return F.when(
            path.isNotNull(),
            F.struct(path.alias("filepath"), call_scope.alias("given")),
        )

    initial_scopes = F.array("given").cast("array<map<string, string>>")
    return with_pushdown_barrier(
        templates.withColumn(
            "scopes", F.aggregate("statements", initial_scopes, append_scope)
        ),
        "scopes",
    ).select(
        *FILE_COLUMNS,
        "page",
        "trail",
        F.zip_with("tags", "passed", attach_scope).alias("tags"),
        F.array_compact(F.transform("statements", build_call)).alias("calls"),
    )
