"""Operators that turn raw crawled text into language-model training data.

Each module is one operator over DataFrames: token files, vector and text
near-duplicates, boilerplate lines, source mixing, URL rules, byte-pair
encoding, language models, language identification and quality rules.
``queries`` applies them with production settings to a folder of tables.

Words are runs of characters other than ASCII white space throughout.
"""
