"""Distributed training, validation and tuning of models."""
