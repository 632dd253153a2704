"""Tests for the corpus operators. All texts, chats and vectors are synthetic."""
