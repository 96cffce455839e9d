"""Jobs for insurance policies and their renewal scores from external models."""
