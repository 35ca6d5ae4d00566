"""Tests for the corpus operators. All texts, chats and identifiers are synthetic."""
