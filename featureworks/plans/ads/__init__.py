"""Jobs for ad impression and campaign data."""
