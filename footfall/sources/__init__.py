"""Readers for tables, log directories, object store listings, source trees and JSON histories."""
