"""Readers and validators of the landed inputs: API responses, sponsors and price bars."""
