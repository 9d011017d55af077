"""Tests for the training data operators. All texts, pages and chats used here are synthetic."""
