"""Jobs for daily application counts per branch and business segment."""
