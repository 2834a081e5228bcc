"""Test script URL resolution on synthetic repositories."""

from footfall import Settings
from footfall.operators.resolution import resolve_script_urls
from footfall.plans import references
from footfall.plans.inputs import Inputs
from tests.comparing import collect_sorted_rows
from tests.made_up import make_assets_df, make_df, write_tables

SETTINGS = Settings(search_strings=("CDN_URL",), asset_host="https://cdn.test/")


def tag(url):
    return f'<script src="{url}"></script>'


def resolve(spark, files, *columns):
    rows = [(*name.split(":"), content) for name, content in files.items()] * 2
    result = resolve_script_urls(
        make_df(spark, "repository string, filepath string, content string", rows),
        make_assets_df(spark, "shop/app.js", "shop/a b.js"),
        SETTINGS,
    )
    return collect_sorted_rows(result.select(*columns))


def test_variables_resolve_from_templates_then_nearest_env_file(spark):
    files = {
        "web:.env": "SITE=root\r\nexport BASE = '${CDN_URL}/${SITE}'\r\n# SITE=comment\r\n",
        "web:sites/a/config/site.env": "SITE=early\nSITE=near",
        "web:top.html": tag("//{{BASE}}/x.js"),
        "web:sites/a/t/page.html": tag("//<%= BASE %>/x.js"),
        "web:sites/a/frame.html": '{% set SITE = "framed" %}{% include "sites/a/child.html" %}',
        "web:sites/a/child.html": '{% extends "sites/a/frame.html" %}'
        + tag("//${BASE}/x.js"),
        "web:sites/a/own.html": "{% extends \"sites/a/frame.html\" %}{% set SITE = 'own' %}"
        + tag("{{ SITE }}${SITE}"),
        "web:empty.html": None,
        "other:page.html": tag("//{{ BASE }}/x.js"),
    }
    assert resolve(spark, files, "filepath", "resolved_url") == [
        ("page.html", "//${BASE}/x.js"),
        ("sites/a/child.html", "//cdn.test/framed/x.js"),
        ("sites/a/own.html", "ownown"),
        ("sites/a/t/page.html", "//cdn.test/near/x.js"),
        ("top.html", "//cdn.test/root/x.js"),
    ]


def test_nested_variables_expand_to_any_depth_and_length(spark):
    chained_vars = "".join(f"V{i}={i}${{V{i + 1}}}\n" for i in range(40))
    files = {
        "web:.env": f"LONG={'x' * 70_000}${{V0}}\n{chained_vars}V40=.js",
        "web:a.html": tag("${LONG}"),
    }
    assert resolve(spark, files, "resolved_url") == [
        (f"{'x' * 70_000}{''.join(map(str, range(40)))}.js",)
    ]


def assign(name, value):
    return f'{{% set {name} = "{value}" %}}'


def include(path):
    return f'{{% include "{path}" %}}'


def test_tag_uses_latest_preceding_assignment(spark):
    fragments = [
        tag("{{ n }}"),
        assign("n", "a"),
        assign("first", "${n}"),
        tag("{{ n }}"),
        assign("n", "{{ n }}b"),
    ]
    files = {"web:page": "".join([*fragments, tag("{{ n }}"), tag("{{ first }}")])}
    assert resolve(spark, files, "occurrence", "resolved_url") == [
        (1, "${n}"),
        (2, "a"),
        (3, "ab"),
        (4, "a"),
    ]


def test_included_template_resolves_per_page_and_per_include(spark):
    files = {
        "web:.env": "DIR=root",
        "web:sub/.env": "DIR=sub",
        "web:partial": tag("${DIR}/${n}") + include("partial") + include("lost"),
        "web:layout": include("partial"),
        "web:twice": assign("n", "a")
        + include("partial")
        + assign("n", "b")
        + include("partial")
        + include("partial"),
        "web:sub/child": '{% extends "layout" %}' + assign("n", "c"),
        "web:defaults": assign("n", "d"),
        "web:borrower": include("partial") + include("defaults") + include("partial"),
        "web:ring1": assign("n", "e") + include("ring2"),
        "web:ring2": tag("${n}") + include("ring1"),
    }
    assert resolve(spark, files, "page", "filepath", "resolved_url") == [
        ("borrower", "partial", "root/${n}"),
        ("borrower", "partial", "root/d"),
        ("ring1", "ring2", "e"),
        ("ring2", "ring2", "${n}"),
        ("sub/child", "partial", "sub/c"),
        ("twice", "partial", "root/a"),
        ("twice", "partial", "root/b"),
    ]


def test_classifies_urls_by_outcome(spark):
    expected = {
        "//{{ cdn_url }}/cidev/shop/a%20b.js?v={{ build }}": (
            "shop/a b.js",
            "listed",
            "shop/a b.js",
        ),
        "{{ FULL }}/shop/app.js": ("shop/app.js", "listed", "shop/app.js"),
        "https://cdn.test/Shop/App.js": ("Shop/App.js", "wrong_case", "shop/app.js"),
        "<% $CDN_URL %>/old/app.js": ("old/app.js", "wrong_folder", "shop/app.js"),
        "//cdn.test/old/../shop/./app.js": ("shop/app.js", "listed", "shop/app.js"),
        "${CDN_URL}/none.js": ("none.js", "unknown", None),
        "https://libs.test/shop/app.js": (None, "elsewhere", None),
        "shop/app.js": (None, "elsewhere", None),
        "": (None, "elsewhere", None),
        "${CDN_URL}/${CIRCLE}.js": (None, "unresolved", None),
        "${CDN_URL}/{{ name | lower }}.js": (None, "unresolved", None),
    }
    files = {
        "web:a.env": "CIRCLE=${CIRCLE}${CIRCLE}\nFULL=https://cdn.test",
        "web:a.html": "".join(map(tag, expected)),
    }
    actual = resolve(spark, files, "url", "asset", "outcome", "listed_asset")
    assert actual == sorted((url, *outcome) for url, outcome in expected.items())


def test_resolved_assets_are_strict_superset_of_script_tag_scan(spark, sample_dir):
    def collect_assets(query):
        return set(
            collect_sorted_rows(
                query(spark, sample_dir)
                .select("repository", "filepath", "occurrence", "asset")
                .dropna()
            )
        )

    def run_resolution(spark, data_dir):
        inputs = Inputs(spark, data_dir)
        return resolve_script_urls(
            inputs.source_files(), inputs.inventory(), inputs.settings
        )

    assert collect_assets(run_resolution) > collect_assets(references.script_tag_scan)


def test_later_fetch_upserts_source_files(spark, tmp_path):
    def make_file_rows(**files):
        return [
            ("home-org", "web", path.replace("env", ".env"), content)
            for path, content in files.items()
        ]

    initial_rows = make_file_rows(env="N=old", layout=tag("${N}/${M}"))
    updated_rows = make_file_rows(
        env="N=new", page='{% extends "layout" %}' + assign("M", "m")
    )
    data_dir = write_tables(
        tmp_path, source_files=initial_rows, template_files=updated_rows
    )
    result = references.template_reference_resolution(spark, data_dir)
    assert collect_sorted_rows(result.select("page", "filepath", "resolved_url")) == [
        ("page", "layout", "new/m")
    ]
