from orderlens.cli import main

raise SystemExit(main())
