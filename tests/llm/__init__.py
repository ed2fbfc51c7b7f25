"""Tests for the LLM training data operators. All texts, credentials and PII in these tests are synthetic."""
