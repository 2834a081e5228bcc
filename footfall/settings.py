"""Deployment-specific configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Settings for one deployment. All filters are literal, case-sensitive strings.

    Attributes:
        asset_filter: Substring that a requested asset must contain. It is also stripped as a prefix from the
            requested asset before the inventory lookup, so a directory must include its trailing slash.
        inventory_filter: Substring that an inventory asset must contain.
        inventory_prefix: For stores with one directory per environment. Only keys under this prefix are included in
            the inventory, and the prefix is stripped from their asset names.
        repository_owner: The organisation whose source files are scanned.
        search_strings: The placeholders that source files use to reference the asset host.
        asset_host: The base URL that precedes an object key when one asset loads another.
    """

    asset_filter: str = "cidev/"
    inventory_filter: str = ""
    inventory_prefix: str = ""
    repository_owner: str = "home-org"
    search_strings: tuple[str, ...] = ("CDN_URL", "cdnUrlJs", "CDN_URL_JS", "CDN_HOST")
    asset_host: str = "https://static.example.test/"


DEFAULTS = Settings()
