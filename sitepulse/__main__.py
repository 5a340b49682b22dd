from sitepulse.cli import main

main()
