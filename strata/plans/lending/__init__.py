"""Lending: who repays late."""
