"""Tests for join-based page expansion, using a recursive reference renderer and synthetic templates."""

import posixpath
import re

import pyarrow.parquet as pq

from footfall.plans.references import dynamic_reference_resolution
from tests.comparing import collect_sorted_rows
from tests.made_up import write_tables

VARIABLE_PATTERN = r"(?:\{\{|\$\{|<%=)\s*(\w+)\s*(?:\}\}|\}|%>)"
LINK_PATTERN = r'\{% (include|extends) "([^"]*)" %\}'
TOKEN_PATTERN = rf"""{LINK_PATTERN}|\{{%\s*set\s+(\w+)\s*=\s*"([^"]*)"\s*%\}}|(?ai:<script[^>]*?\ssrc=["']([^"']*)["'])"""


def reference_expand_page(page, files):
    def interpolate(text, resolve):
        parts = [
            resolve(part) if index % 2 else part
            for index, part in enumerate(re.split(VARIABLE_PATTERN, text))
        ]
        return None if None in parts else "".join(parts)

    def resolve_setting(name, ancestors=()):
        if name in settings and name not in ancestors:
            return interpolate(
                settings[name],
                lambda dependency: resolve_setting(dependency, (*ancestors, name)),
            )

    def resolve_variable(name):
        return assignments[name] if name in assignments else resolve_setting(name)

    def expand(path, ancestors):
        tokens = re.finditer(
            TOKEN_PATTERN, "" if path in ancestors else files.get(path) or ""
        )
        for token in sorted(tokens, key=lambda token: token[1] == "extends"):
            if token[1]:
                yield from expand(token[2], (*ancestors, path))
            elif token[3]:
                assignments[token[3]] = interpolate(token[4], resolve_variable)
            else:
                yield interpolate(token[5], resolve_variable)

    settings = {}
    assignments = {}
    parent_dirs = page.split("/")[:-1]
    for depth in range(len(parent_dirs) + 1):
        content = files.get("/".join([*parent_dirs[:depth], "config/site.env"])) or ""
        settings.update(re.findall(r"(?m)^ *(\w+)=(.*?)[ \r]*$", content))
    return list(expand(page, ()))


def test_expansion_matches_reference_renderer_on_sample_data(spark, sample_dir):
    repositories, expected = {}, []
    for table in ("source_files", "template_files"):
        org_files = pq.read_table(
            f"{sample_dir}/{table}.parquet", filters=[("repo_owner", "=", "home-org")]
        )
        for row in org_files.to_pylist():
            repositories.setdefault(row["repository"], {})[row["filepath"]] = row[
                "content"
            ]
    listed_assets = set(
        pq.read_table(f"{sample_dir}/asset_listing.parquet")["asset"].to_pylist()
    )
    for repository, files in repositories.items():
        for page in files.keys() - {
            path
            for text in files.values()
            for _, path in re.findall(LINK_PATTERN, text or "")
        }:
            for occurrence, url in enumerate(reference_expand_page(page, files), 1):
                host_match = re.match(
                    r"(?:https?:)?//static\.example\.test(/[^?#]*)", url or ""
                )
                asset = (
                    host_match
                    and (
                        posixpath.normpath(host_match[1])
                        if "/." in host_match[1]
                        else host_match[1]
                    )[1:]
                )
                fallback_outcome = "unresolved" if url is None else "external"
                outcome = (
                    ("listed" if asset in listed_assets else "missing")
                    if host_match
                    else fallback_outcome
                )
                expected.append((repository, page, occurrence, url, asset, outcome))
    assert len({row[-1] for row in expected}) == 4
    assert collect_sorted_rows(
        dynamic_reference_resolution(spark, sample_dir)
    ) == sorted(expected)


def test_handles_evaluation_order_scoping_cycles_and_tags_spanning_files(
    spark, tmp_path
):
    chained_settings = "".join(f"S{depth}=${{S{depth + 1}}}\n" for depth in range(3000))
    files = {
        "config/site.env": f"{chained_settings}S3000=deep\nA=root\nLOOP=x${{LOOP}}\nOF_A=${{A}}",
        "site/config/site.env": "A=first\r\n  A=near \r\n# A=no",
        "site/page": '{% extends "layout" %}{% include "part" %}{%set A="${A}+"%}{% include "part" %}',
        "part": '<script src="{{ A }}">{% include "gone" %}{% include "part" %}{% set B = "<%=A%>!" %}',
        "layout": '<script src="${B}"><script src="${LOOP}"><script src="${S0}/${OF_A}"><SCRIPT {% include "rest" %}',
        "rest": "src='https://static.example.test/a/../b%20.js?v=1'>",
        "empty": None,
    }
    data_dir = write_tables(
        tmp_path,
        template_files=[("home-org", "web", *file) for file in files.items()] * 2,
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(dynamic_reference_resolution(spark, data_dir))
    ] == [
        (1, "near", None, "external"),
        (2, "near+", None, "external"),
        (3, "near+!", None, "external"),
        (4, None, None, "unresolved"),
        (5, "deep/near", None, "external"),
        (6, "https://static.example.test/a/../b%20.js?v=1", "b%20.js", "missing"),
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert dynamic_reference_resolution(spark, empty_dir).isEmpty()
