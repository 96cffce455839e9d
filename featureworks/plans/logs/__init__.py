"""Jobs for the site's user activity log."""
