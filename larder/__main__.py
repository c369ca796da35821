"""Entry point for ``python -m larder``."""

from larder.cli import main

raise SystemExit(main())
