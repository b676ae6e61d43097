"""Operators that turn raw text, vectors and web archives into language-model training data."""
